SELECT source_file, log_type, upload_id,
       CASE WHEN upload_id IS NULL THEN 'kept' WHEN f.outcome IS NULL THEN 'inserted' ELSE 'updated' END AS state,
       coalesce(u.total, f.total) AS total, coalesce(u.errors, f.errors) AS errors, coalesce(u.mean, f.mean) AS mean
FROM (SELECT * FROM file_outcomes WHERE outcome = 'processed') f
FULL JOIN newest_uploads u USING (source_file, log_type)
