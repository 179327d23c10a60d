SELECT session_id, first(user_id ORDER BY place) FILTER (user_id IS NOT NULL) AS user_id,
       min(event_time) AS started_at, max(event_time) AS ended_at, count(*) AS events,
       count(*) FILTER (failed) AS error_events, sum(duration_ms) AS total_duration_ms,
       first(action ORDER BY place) AS first_action, last(action ORDER BY place) AS last_action,
       last(failed ORDER BY place) AS ended_in_error
FROM timed_events
WHERE session_id IS NOT NULL
GROUP BY session_id
