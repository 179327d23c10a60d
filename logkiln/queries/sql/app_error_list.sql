SELECT source_file, '[' || string_agg(
    json_object('timestamp', time_text, 'type', error_type, 'message', error_message), ',' ORDER BY pos
) || ']' AS errors
FROM events
WHERE is_error AND source_file IN (SELECT source_file FROM file_outcomes WHERE outcome = 'processed')
GROUP BY ALL
