SELECT source_file, log_type, if(source_file IN (SELECT source_file FROM seen_files), 'changed', 'new') AS change,
       outcome, total, errors, mean
FROM file_outcomes ANTI JOIN seen_files USING (source_file, size_bytes, modified_at)
WHERE outcome <> 'ignored'
