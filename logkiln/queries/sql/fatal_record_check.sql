SELECT source_file, pos, log_type, verdict AS reason, line FROM judged_lines WHERE upload_id IS NULL AND is_fatal
