SELECT upload_day + age::INT AS day, sum(if(age = 0, size_bytes, 0))::BIGINT AS uploaded_bytes,
       count(*) AS held_files, sum(size_bytes)::BIGINT AS held_bytes
FROM (SELECT timezone('UTC', modified_at)::DATE AS upload_day, size_bytes, unnest(range(30)) AS age FROM log_files)
GROUP BY ALL
