SELECT r.source_file, r.pos, r.event_time, r.path, r.status,
       e.source_file AS cause_file, e.pos AS cause_pos, e.error_type, e.error_message
FROM (SELECT * FROM timed_requests WHERE failed) r
LEFT JOIN (SELECT * FROM timed_events WHERE is_error) e
    ON e.ip = r.ip AND e.endpoint = r.path AND abs(epoch_us(e.event_time) - epoch_us(r.event_time)) <= 10000000
QUALIFY row_number() OVER (PARTITION BY r.source_file, r.pos
                           ORDER BY abs(epoch_us(e.event_time) - epoch_us(r.event_time)), e.place) = 1
