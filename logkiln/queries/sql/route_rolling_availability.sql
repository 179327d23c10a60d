SELECT route, day, count(*) AS requests, count(*) FILTER (failed) AS server_errors,
       (sum(count(*)) OVER seven_days)::BIGINT AS requests_7d,
       (sum(count(*) FILTER (failed)) OVER seven_days)::BIGINT AS server_errors_7d,
       1 - server_errors_7d / requests_7d AS availability_7d, 100 * server_errors_7d / requests_7d AS budget_used
FROM timed_requests
GROUP BY route, day
WINDOW seven_days AS (PARTITION BY route ORDER BY day RANGE INTERVAL 6 DAYS PRECEDING)
