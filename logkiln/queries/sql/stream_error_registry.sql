SELECT coalesce(error_type, '') AS error_type, count(*) AS records, count(DISTINCT user_id) AS users,
       min(event_time) AS first_seen, max(event_time) AS last_seen,
       last(error_message ORDER BY place) AS last_message, last(source_file ORDER BY place) AS last_source_file
FROM timed_events
WHERE is_error
GROUP BY 1
