SELECT source_file,
       CASE WHEN source_file ILIKE '%access%' THEN 'access' WHEN source_file ILIKE '%app%' THEN 'app'
            ELSE 'unknown' END AS log_type,
       count(*) AS notices, min(sent_at) AS first_sent_at, max(sent_at) AS last_sent_at,
       last(message_id ORDER BY sent_at, message_id) AS last_message_id
FROM manifest
WHERE source_file LIKE 'logs/%.log'
GROUP BY source_file
