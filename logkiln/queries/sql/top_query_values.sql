WITH pieces AS (
    SELECT route, ip, unnest(string_split(regexp_extract(url, '\?(.*)', 1), '&')) AS piece FROM requests
), escaped AS (
    SELECT route, ip,
           regexp_replace(replace(replace(piece, '+', ' '), '%', '%25'), '%25([0-9A-Fa-f]{2})', '%\1', 'g') AS piece
    FROM pieces WHERE pieces.piece <> ''
), counts AS (
    SELECT route, url_decode(split_part(piece, '=', 1)) AS parameter,
           url_decode(regexp_extract(piece, '=(.*)', 1)) AS value, count(*) AS uses, count(DISTINCT ip) AS clients
    FROM escaped GROUP BY ALL
)
SELECT route, parameter,
       (row_number() OVER (PARTITION BY route, parameter ORDER BY uses DESC, value))::INT AS value_rank,
       value, uses, clients
FROM counts
QUALIFY value_rank <= 10
