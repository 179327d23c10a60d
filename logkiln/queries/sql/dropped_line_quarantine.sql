SELECT source_file, pos, log_type,
       CASE WHEN regexp_full_match(line, '[ \t\r]*') THEN 'blank'
            WHEN log_type = 'access' THEN 'no_match' ELSE 'invalid_json' END AS reason,
       line, avg((verdict = 'dropped')::INT) OVER (PARTITION BY source_file) AS file_drop_share
FROM judged_lines
WHERE upload_id IS NULL
QUALIFY verdict = 'dropped'
