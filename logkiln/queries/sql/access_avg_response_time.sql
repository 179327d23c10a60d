SELECT source_file, mean AS avg_response_time FROM file_figures WHERE log_type = 'access'
