SELECT source_file[:cut] AS folder, (length(folder) - length(replace(folder, '/', '')))::INT AS depth,
       count(*) AS files, sum(size_bytes)::BIGINT AS bytes,
       sum(if(selected AND log_type <> 'unknown', 0, size_bytes))::BIGINT AS unprocessed_bytes,
       max(modified_at) AS last_modified_at
FROM (SELECT *, unnest(range(1, length(source_file) + 1)) AS cut FROM log_files JOIN file_keys USING (source_file))
WHERE source_file[cut] = '/'
GROUP BY ALL
