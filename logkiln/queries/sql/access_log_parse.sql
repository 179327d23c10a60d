SELECT source_file, pos, ip, time_text, event_time, method, url, status, size, response_time FROM requests
