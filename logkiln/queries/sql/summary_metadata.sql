SELECT log_type, source_file, '2025-04-10T03:04:05.678901' AS processed_at, total, errors, mean
FROM file_outcomes
WHERE outcome = 'processed'
