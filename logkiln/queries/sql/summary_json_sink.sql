SELECT source_file, log_type, '2025-04-10T03:04:05.678901' AS processed_at, output_key, total, errors, mean
FROM file_outcomes
WHERE outcome = 'processed'
