SELECT source_file, count(message_id) AS notices, min(sent_at) AS first_sent_at, max(sent_at) AS last_sent_at,
       CASE WHEN modified_at IS NULL THEN 'no_file'
            WHEN notices = 0 THEN 'never_notified'
            WHEN last_sent_at < modified_at THEN 'stale'
            WHEN notices > 1 THEN 'repeated'
            ELSE 'ok' END AS state
FROM manifest FULL JOIN log_files USING (source_file)
WHERE source_file LIKE 'logs/%.log'
GROUP BY source_file, modified_at
