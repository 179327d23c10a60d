WITH levels AS (
    SELECT source_file, string_agg(to_json(level) || ':' || hits, ',' ORDER BY first_pos) AS entries
    FROM (SELECT source_file, level, count(*) AS hits, min(pos) AS first_pos FROM events GROUP BY ALL)
    GROUP BY ALL
), actions AS (
    SELECT source_file, string_agg(to_json(action) || ':' || hits, ',' ORDER BY first_pos) AS entries
    FROM (SELECT source_file, action, count(*) AS hits, min(pos) AS first_pos FROM events GROUP BY ALL)
    GROUP BY ALL
), failures AS (
    SELECT source_file, string_agg(
        json_object('timestamp', time_text, 'type', error_type, 'message', error_message), ',' ORDER BY pos
    ) AS entries
    FROM events WHERE is_error GROUP BY ALL
)
SELECT source_file, total AS total_events, concat('{', levels.entries, '}') AS log_levels,
       concat('{', actions.entries, '}') AS actions, concat('[', failures.entries, ']') AS errors,
       mean AS avg_duration_ms
FROM file_outcomes
LEFT JOIN levels USING (source_file)
LEFT JOIN actions USING (source_file)
LEFT JOIN failures USING (source_file)
WHERE outcome = 'processed' AND log_type = 'app'
