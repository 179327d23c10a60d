SELECT ip, min(event_time) AS started_at, max(event_time) AS ended_at, count(*) AS requests,
       count(*) FILTER (is_error) AS errors, count(DISTINCT path) AS paths,
       first(path ORDER BY place) AS entry_path, last(path ORDER BY place) AS exit_path
FROM visit_requests
GROUP BY ip, visit
