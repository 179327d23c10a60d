WITH uses AS (
    SELECT unnest(['client', 'page', 'software']) AS dimension, unnest([ip, path, agent]) AS member,
           unnest([if(len(parts) = 4 AND list_has_all([n::VARCHAR FOR n IN range(256)], parts),
                      array_to_string(parts[:3], '.') || '.0/24', 'invalid'), route, NULL]) AS parent,
           if(modified_at < TIMESTAMPTZ '2025-03-24 00:00:00+00', 1, 2) AS load_no, event_time
    FROM (SELECT *, string_split(ip, '.') AS parts FROM requests) LEFT JOIN log_files USING (source_file)
)
SELECT dimension, member, row_number() OVER (PARTITION BY dimension ORDER BY min(load_no), member) AS member_id,
       parent, min(load_no) AS first_load, count(*) AS requests, max(event_time) AS last_seen
FROM uses
GROUP BY dimension, member, parent
