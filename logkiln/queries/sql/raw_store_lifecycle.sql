WITH versions AS (
    SELECT source_file, modified_at AS stored_at,
           (SELECT coalesce(sum(strlen(line) + 1), 0) FROM log_lines l WHERE l.source_file = f.source_file) AS bytes
    FROM log_files f
    UNION ALL
    SELECT source_file, uploaded_at, octet_length(file_content) FROM log_uploads WHERE file_content IS NOT NULL
),
runs AS (
    SELECT run_at, lag(run_at, 1, '-infinity') OVER (ORDER BY run_at) AS run_before
    FROM (SELECT (unnest(['2025-04-01', '2025-04-08', '2025-04-15', '2025-05-08']) || ' 00:00:00+00')::TIMESTAMPTZ)
        AS clocks(run_at)
),
fates AS (
    SELECT run_at, log_type, source_file, bytes, stored_at + INTERVAL 720 HOURS AS expires_at,
           stored_at > run_before AND stored_at <= run_at AS added,
           expires_at > run_before AND expires_at <= run_at AS expired,
           stored_at <= run_at AND expires_at > run_at AS kept
    FROM (SELECT *, unnest(['access', 'app', 'unknown']) AS log_type FROM runs)
    LEFT JOIN (SELECT * FROM versions JOIN file_keys USING (source_file)) USING (log_type)
)
SELECT run_at, log_type, count(*) FILTER (added) AS added_versions, count(*) FILTER (expired) AS expired_versions,
       coalesce(sum(bytes) FILTER (expired), 0)::BIGINT AS freed_bytes, count(*) FILTER (kept) AS kept_versions,
       count(DISTINCT source_file) FILTER (kept) AS kept_keys,
       coalesce(sum(bytes) FILTER (kept), 0)::BIGINT AS kept_bytes
FROM fates
GROUP BY ALL
