SELECT route,
       (row_number() OVER (PARTITION BY route ORDER BY response_time DESC, source_file, pos))::INT AS slow_rank,
       source_file, pos, event_time, url, status, response_time
FROM requests
QUALIFY slow_rank <= 10
