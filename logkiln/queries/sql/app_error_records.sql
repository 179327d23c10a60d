SELECT source_file, pos, row_number() OVER (PARTITION BY source_file ORDER BY pos) AS error_no,
       time_text, error_type, error_message
FROM events
WHERE is_error
