SELECT source_file, total AS total_requests FROM file_figures WHERE log_type = 'access'
