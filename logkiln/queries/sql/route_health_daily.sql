SELECT day, route, coalesce(requests, 0) AS requests, coalesce(server_errors, 0) AS server_errors, mean_response_ms,
       coalesce(events, 0) AS events, coalesce(error_events, 0) AS error_events, mean_duration_ms
FROM (SELECT day, route, count(*) AS requests, count(*) FILTER (failed) AS server_errors,
             1000 * avg(response_time) AS mean_response_ms
      FROM timed_requests GROUP BY ALL)
FULL JOIN (SELECT day, route, count(*) AS events, count(*) FILTER (failed) AS error_events,
                  avg(duration_ms) AS mean_duration_ms
           FROM timed_events WHERE endpoint IS NOT NULL GROUP BY ALL) USING (day, route)
