WITH steps AS (
    SELECT route AS from_route, lead(route, 1, 'visit end') OVER along AS to_route,
           lead(epoch(event_time)) OVER along - epoch(event_time) AS pause
    FROM visit_requests
    WINDOW along AS (PARTITION BY ip, visit ORDER BY place)
    UNION ALL
    SELECT 'visit start', first(route ORDER BY place), NULL FROM visit_requests GROUP BY ip, visit
)
SELECT from_route, to_route, count(*) AS moves, count(*) / sum(count(*)) OVER (PARTITION BY from_route) AS share,
       avg(pause) AS mean_seconds
FROM steps
GROUP BY from_route, to_route
