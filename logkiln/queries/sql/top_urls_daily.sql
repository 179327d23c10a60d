SELECT day, (row_number() OVER (PARTITION BY day ORDER BY count(*) DESC, min(place)))::INT AS url_rank, url,
       count(*) AS hits, count(*) / sum(count(*)) OVER (PARTITION BY day) AS share,
       count(DISTINCT source_file) AS files
FROM timed_requests
GROUP BY day, url
QUALIFY url_rank <= 5
