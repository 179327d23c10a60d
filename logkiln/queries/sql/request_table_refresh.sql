SELECT day, source_file, count(*) AS requests, count(*) FILTER (is_error) AS errors, l.upload_id
FROM judged_lines l LEFT JOIN newest_uploads u USING (source_file)
WHERE l.log_type = 'access' AND verdict = 'counted' AND event_time IS NOT NULL
  AND l.upload_id IS NOT DISTINCT FROM u.upload_id
GROUP BY ALL
