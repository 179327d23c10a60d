SELECT source_file, status, count(*) AS records FROM requests GROUP BY ALL
