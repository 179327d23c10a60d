WITH believable AS (
    SELECT log_type, event_time,
           coalesce(nullif(regexp_extract(source_file, '/\d{4}-\d\d-\d\d/([^/]+)/', 1), ''),
                    string_split(source_file, '/')[-2]) AS host
    FROM records LEFT JOIN log_files USING (source_file)
    WHERE epoch(coalesce(modified_at, (SELECT max(modified_at) FROM log_files), event_time)) - epoch(event_time)
          BETWEEN -86400 AND 365 * 86400
)
SELECT host, log_type, event_time AS silent_from, coalesce(returned_at, observed_until) AS silent_until,
       (epoch_us(silent_until) - epoch_us(silent_from)) / 1e6 AS seconds, returned_at IS NULL AS is_ongoing
FROM (SELECT *, lead(event_time) OVER (PARTITION BY host, log_type ORDER BY event_time) AS returned_at,
             max(event_time) OVER () AS observed_until
      FROM believable)
WHERE seconds > 6 * 3600
