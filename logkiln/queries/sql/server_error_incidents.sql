WITH windowed AS (SELECT *, floor(epoch(event_time) / 300)::BIGINT AS w FROM timed_requests),
bad AS (
    SELECT w, w - row_number() OVER (ORDER BY w) AS incident
    FROM windowed GROUP BY w
    HAVING count(*) FILTER (failed) >= 3 AND 5 * count(*) FILTER (failed) >= count(*)
)
SELECT to_timestamp(min(w) * 300) AS started_at, to_timestamp(max(w) * 300 + 300) AS ended_at, count(*) AS requests,
       count(*) FILTER (failed) AS server_errors, count(DISTINCT ip) FILTER (failed) AS affected_clients,
       first(route ORDER BY route_errors DESC, route) AS worst_route
FROM (SELECT *, count(*) FILTER (failed) OVER (PARTITION BY incident, route) AS route_errors
      FROM windowed JOIN bad USING (w))
GROUP BY incident
