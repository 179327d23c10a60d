SELECT source_file, log_type, output_key FROM file_outcomes WHERE outcome = 'processed'
