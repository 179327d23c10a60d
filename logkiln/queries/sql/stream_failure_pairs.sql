SELECT r.source_file AS request_file, r.pos AS request_pos, e.source_file AS error_file, e.pos AS error_pos,
       r.status, e.error_type, epoch_us(e.event_time) - epoch_us(r.event_time) AS gap_micros
FROM timed_requests r JOIN timed_events e ON e.ip = r.ip AND e.endpoint = r.path
WHERE r.failed AND e.is_error AND abs(gap_micros) <= 10000000
