SELECT source_file, url, count(*) AS hits, min(pos) AS first_pos,
       (row_number() OVER (PARTITION BY source_file ORDER BY hits DESC, first_pos))::INT AS url_rank
FROM requests
GROUP BY source_file, url
QUALIFY url_rank <= 5
