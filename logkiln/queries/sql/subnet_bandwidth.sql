WITH subnets AS (
    SELECT if(len(parts) = 4 AND list_has_all([n::VARCHAR FOR n IN range(256)], parts),
              array_to_string(parts[:3], '.') || '.0/24', 'invalid') AS subnet,
           count(*) AS requests, count(DISTINCT ip) AS clients, coalesce(sum(size), 0)::BIGINT AS bytes
    FROM (SELECT ip, size, string_split(ip, '.') AS parts FROM requests)
    GROUP BY 1
)
SELECT *, row_number() OVER ranking AS bytes_rank,
       sum(bytes) OVER ranking / nullif(sum(bytes) OVER (), 0) AS cumulative_share
FROM subnets
WINDOW ranking AS (ORDER BY bytes DESC, subnet)
