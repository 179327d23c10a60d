SELECT upload_id, source_file, log_type, outcome, failure AS reason, total, errors, mean FROM upload_outcomes
