SELECT coalesce(error_type, '') AS error_type,
       regexp_replace(coalesce(error_message, ''), '[0-9]+', '#', 'g') AS signature,
       count(*) AS records, count(DISTINCT source_file) AS files, count(DISTINCT user_id) AS users,
       min(event_time) AS first_seen, max(event_time) AS last_seen,
       first(coalesce(error_message, '') ORDER BY source_file, pos) AS example
FROM events
WHERE is_error
GROUP BY 1, 2
