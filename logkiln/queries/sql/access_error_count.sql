SELECT source_file, errors FROM file_figures WHERE log_type = 'access'
