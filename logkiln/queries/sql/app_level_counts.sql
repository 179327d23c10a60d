SELECT source_file, level, count(*) AS records FROM events GROUP BY ALL
