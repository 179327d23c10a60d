SELECT day, action, count(*) AS events, count(*) FILTER (level = 'INFO') AS info_events,
       count(*) FILTER (level = 'WARNING') AS warning_events, count(*) FILTER (level = 'ERROR') AS error_events,
       count(*) - info_events - warning_events - error_events AS other_events, avg(duration_ms) AS mean_duration_ms,
       list(duration_ms ORDER BY duration_ms)[(95 * count(*) + 99) // 100] AS p95_duration_ms
FROM timed_events
GROUP BY day, action
