SELECT upload_id, pos AS line_no, source_file, line FROM upload_lines
