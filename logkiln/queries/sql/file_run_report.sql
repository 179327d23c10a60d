SELECT source_file, log_type, outcome, reason, fatal_pos, output_key,
       if(outcome IN ('processed', 'failed'), coalesce(counted_lines, 0), NULL) AS counted_lines,
       if(outcome IN ('processed', 'failed'), coalesce(dropped_lines, 0), NULL) AS dropped_lines,
       if(outcome IN ('processed', 'failed'), coalesce(fatal_lines, 0), NULL) AS fatal_lines
FROM file_outcomes
