SELECT source_file, pos, time_text, event_time, level, action, user_id, session_id, message, duration_ms,
       ip, endpoint, error_type, error_message
FROM events
