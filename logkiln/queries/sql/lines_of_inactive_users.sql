-- The lines that user_data_erasure leaves out, each with its kind.
WITH users AS (
    SELECT user_id FROM events WHERE user_id IS NOT NULL
    GROUP BY user_id HAVING max(event_time) < TIMESTAMPTZ '2025-03-17 00:00:00+00'
), own_events AS (
    SELECT * FROM events SEMI JOIN users USING (user_id)
), sightings AS (
    SELECT ip, event_time, user_id FROM timed_events
    WHERE user_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY ip, event_time ORDER BY place DESC) = 1
)
SELECT source_file, pos, 'user_events' AS kind FROM own_events
UNION ALL
SELECT source_file, pos, 'session_events' FROM events SEMI JOIN own_events USING (session_id) WHERE user_id IS NULL
UNION ALL
SELECT r.source_file, r.pos, 'requests'
FROM timed_requests r ASOF JOIN sightings s ON s.ip = r.ip AND s.event_time <= r.event_time
WHERE epoch_us(r.event_time) - epoch_us(s.event_time) <= 1800000000 AND s.user_id IN (FROM users)
UNION ALL
SELECT source_file, pos, 'other_lines'
FROM log_lines ANTI JOIN records USING (source_file, pos)
SEMI JOIN users ON contains(line, '"' || user_id || '"') OR contains(line, '''' || user_id || '''')
