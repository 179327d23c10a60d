SELECT source_file, total AS total_events FROM file_figures WHERE log_type = 'app'
