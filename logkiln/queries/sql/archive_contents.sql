-- What an archive of the listed files must hold. How many data files hold it is left open.
SELECT upload_day, log_type, count(DISTINCT source_file) AS files, count(*) FILTER (pos IS NULL) AS empty_files,
       count(pos) AS lines, coalesce(sum(strlen(line)), 0)::BIGINT AS text_bytes
FROM file_outcomes LEFT JOIN log_lines USING (source_file)
GROUP BY ALL
