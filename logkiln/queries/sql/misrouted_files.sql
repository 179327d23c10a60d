WITH counts AS (
    SELECT source_file, log_type, count(*) AS lines, count(*) FILTER (a.verdict = 'counted') AS access_lines,
           count(*) FILTER (e.verdict = 'counted') AS app_lines
    FROM access_lines a JOIN app_lines e USING (source_file, log_type, pos)
    WHERE a.upload_id IS NULL AND e.upload_id IS NULL
    GROUP BY ALL
)
SELECT source_file, log_type,
       CASE WHEN 2 * access_lines > lines THEN 'access' WHEN 2 * app_lines > lines THEN 'app' END AS content_type,
       lines, access_lines, app_lines
FROM counts
WHERE content_type <> log_type
