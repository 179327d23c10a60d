WITH documents AS (SELECT * FROM file_outcomes WHERE outcome = 'processed'),
merged AS (
    SELECT upload_day, log_type, string_agg(to_json(name) || ':' || hits, ',' ORDER BY name) AS entries
    FROM (SELECT upload_day, log_type, coalesce(status, level) AS name, count(*) AS hits
          FROM records JOIN documents USING (source_file, log_type) GROUP BY ALL)
    GROUP BY ALL
)
SELECT upload_day, log_type, count(*) AS files, count(*) FILTER (d.total = 0) AS zero_files,
       sum(d.total)::BIGINT AS total, sum(errors)::BIGINT AS errors,
       sum(mean * d.total) / nullif(sum(d.total), 0) AS mean, concat('{', entries, '}') AS counts
FROM documents d LEFT JOIN merged USING (upload_day, log_type)
GROUP BY ALL
