SELECT source_file, log_type
FROM log_files JOIN file_keys USING (source_file)
WHERE selected AND log_type <> 'unknown'
