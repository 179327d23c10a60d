WITH sightings AS (
    SELECT ip, event_time, user_id, session_id FROM timed_events
    WHERE user_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY ip, event_time ORDER BY place DESC) = 1
), matches AS (
    SELECT r.source_file, r.pos, s.user_id, s.session_id, s.event_time AS matched_at
    FROM timed_requests r ASOF JOIN sightings s ON s.ip = r.ip AND s.event_time <= r.event_time
    WHERE epoch_us(r.event_time) - epoch_us(s.event_time) <= 1800000000
)
SELECT source_file, pos, ip, event_time, m.user_id, m.session_id, matched_at
FROM timed_requests LEFT JOIN matches m USING (source_file, pos)
