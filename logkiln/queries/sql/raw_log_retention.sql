SELECT upload_day, log_type, count(*) AS files, count(*) FILTER (expired) AS expired_files,
       sum(if(expired, size_bytes, 0))::BIGINT AS freed_bytes,
       sum(if(expired, lines, 0))::BIGINT AS removed_lines, sum(if(expired, 0, lines))::BIGINT AS kept_lines
FROM (SELECT *, modified_at + INTERVAL 720 HOURS <= TIMESTAMPTZ '2025-04-10 00:00:00+00' AS expired,
             (SELECT count(*) FROM log_lines l WHERE l.source_file = f.source_file) AS lines
      FROM file_outcomes f)
GROUP BY ALL
