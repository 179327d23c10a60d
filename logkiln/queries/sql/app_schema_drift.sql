WITH outer_members AS (
    SELECT source_file, pos, event_time, name, members[list_position(names, name)] AS member
    FROM (SELECT *, unnest(list_distinct(names)) AS name FROM events)
), fields AS (
    SELECT source_file, pos, event_time, 1 AS depth, name AS field, json_type(member) AS kind FROM outer_members
    UNION
    SELECT source_file, pos, event_time, 2, name || '.' || unnest(json_keys(member)),
           json_type(unnest(json_extract(member, '$.*')))
    FROM outer_members WHERE json_type(member) = 'OBJECT'
)
SELECT depth, field,
       CASE WHEN kind = 'VARCHAR' THEN 'string'
            WHEN kind IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number' ELSE lower(kind) END AS json_type,
       count(*) AS events, count(*) / (SELECT count(*) FROM events) AS share,
       min(event_time) AS first_seen, max(event_time) AS last_seen
FROM fields
GROUP BY 1, 2, 3
