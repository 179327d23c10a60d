SELECT source_file, count(*) AS timed_lines, count(*) FILTER (origin.key <> source_file) AS reshipped_lines,
       (min(origin)).key AS first_source, reshipped_lines = timed_lines AS all_reshipped
FROM (SELECT source_file, min({'at': modified_at, 'key': source_file}) OVER (PARTITION BY line) AS origin
      FROM records JOIN log_files USING (source_file)
      WHERE event_time IS NOT NULL)
GROUP BY source_file
HAVING reshipped_lines > 0
