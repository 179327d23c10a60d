SELECT source_file, log_type, size_bytes, modified_at
FROM log_files JOIN file_keys USING (source_file)
WHERE selected
