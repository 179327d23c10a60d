SELECT to_timestamp(w * 300) AS window_start, action, count(*) AS events, count(*) FILTER (failed) AS error_events,
       error_events / count(*) AS error_rate
FROM (SELECT action, failed, floor(epoch(event_time) / 300) - unnest([0, 1, 2]) AS w FROM timed_events)
GROUP BY w, action
HAVING error_events >= 3 AND 5 * error_events >= count(*)
