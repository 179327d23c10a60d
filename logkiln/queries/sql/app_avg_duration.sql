SELECT source_file, mean AS avg_duration_ms FROM file_figures WHERE log_type = 'app'
