WITH flights AS (
    SELECT day, event_time, response_time, epoch(event_time)::BIGINT AS began
    FROM timed_requests WHERE response_time > 0
), levels AS (
    SELECT s.day, s.event_time, count(*) AS in_flight
    FROM (SELECT DISTINCT day, event_time, began FROM flights) s
    JOIN flights f ON f.began <= s.began AND s.began < f.began + f.response_time
    GROUP BY ALL
)
SELECT day, requests, busy_seconds, max(in_flight) AS peak_in_flight,
       first(event_time ORDER BY in_flight DESC, event_time) AS peak_at
FROM levels
JOIN (SELECT day, count(*) AS requests, sum(response_time) AS busy_seconds FROM flights GROUP BY ALL) USING (day)
GROUP BY ALL
