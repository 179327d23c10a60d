SELECT path, referer, count(*) AS hits, count(DISTINCT ip) AS clients, max(event_time) AS last_hit_at,
       (SELECT max(event_time) FROM requests s WHERE s.path = r.path AND s.status[1] = '2') AS last_served_at
FROM requests r
WHERE status = '404' AND referer NOT IN ('', '-')
GROUP BY path, referer
