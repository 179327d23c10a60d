WITH RECURSIVE links AS MATERIALIZED (
    SELECT DISTINCT split_part(referer[length('https://shop.example/'):], '?', 1) AS source, path AS target
    FROM requests
    WHERE status[1] IN ('2', '3') AND starts_with(referer, 'https://shop.example/')
), reached (path, depth, parent) USING KEY (path) AS (
    SELECT '/', 0, NULL::VARCHAR
    UNION ALL
    SELECT target, min(depth) + 1, min(source)
    FROM reached JOIN links ON source = path
    WHERE target NOT IN (SELECT path FROM recurring.reached)
    GROUP BY target
)
SELECT * FROM reached
