WITH statuses AS (
    SELECT source_file, string_agg(to_json(status) || ':' || hits, ',' ORDER BY first_pos) AS entries
    FROM (SELECT source_file, status, count(*) AS hits, min(pos) AS first_pos FROM requests GROUP BY ALL)
    GROUP BY ALL
), urls AS (
    SELECT source_file, list(to_json(url) || ':' || hits ORDER BY hits DESC, first_pos) AS entries
    FROM (SELECT source_file, url, count(*) AS hits, min(pos) AS first_pos FROM requests GROUP BY ALL)
    GROUP BY ALL
)
SELECT source_file, total AS total_requests, concat('{', statuses.entries, '}') AS status_codes,
       mean AS avg_response_time, errors, concat('{', array_to_string(urls.entries[:5], ','), '}') AS top_urls
FROM file_outcomes LEFT JOIN statuses USING (source_file) LEFT JOIN urls USING (source_file)
WHERE outcome = 'processed' AND log_type = 'access'
