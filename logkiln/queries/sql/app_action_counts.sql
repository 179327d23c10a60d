SELECT source_file, action, count(*) AS records FROM events GROUP BY ALL
