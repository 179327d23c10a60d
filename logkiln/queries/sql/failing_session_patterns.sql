WITH RECURSIVE baskets AS (
    SELECT list(DISTINCT action) AS held, bool_or(failed) AS failed
    FROM events WHERE session_id IS NOT NULL GROUP BY session_id
), sets (items, sessions, failing_sessions) AS (
    SELECT []::VARCHAR[], 0::BIGINT, 0::BIGINT
    UNION ALL
    SELECT list_append(items, item), count(*), count(*) FILTER (failed)
    FROM (SELECT items, failed, unnest(held) AS item FROM sets JOIN baskets ON list_has_all(held, items))
    WHERE len(items) = 0 OR item > items[-1]
    GROUP BY 1
    HAVING count(*) >= 5 AND 50 * count(*) >= (SELECT count(*) FROM baskets)
)
SELECT to_json(items)::VARCHAR AS actions, len(items)::INT AS set_size, sessions, failing_sessions,
       failing_sessions / sessions / (SELECT nullif(avg(failed::INT), 0) FROM baskets) AS lift
FROM sets
WHERE len(items) > 0
