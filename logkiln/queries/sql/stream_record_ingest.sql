SELECT CASE WHEN verdict <> 'counted' THEN 'quarantine' WHEN log_type = 'access' THEN 'requests' ELSE 'events' END
           AS target,
       source_file, count(*) AS records, min(pos) AS first_pos, max(pos) AS last_pos,
       max(event_time) FILTER (verdict = 'counted') AS last_event_time
FROM judged_lines
WHERE upload_id IS NULL
GROUP BY ALL
