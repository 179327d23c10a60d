SELECT ip, count(*) AS requests, max(rate) AS peak_load, first(event_time ORDER BY rate DESC, event_time) AS peak_at,
       count(*) FILTER (rate > 20) AS over_limit
FROM (SELECT ip, event_time, count(*) OVER (PARTITION BY ip ORDER BY epoch(event_time) RANGE 59 PRECEDING) AS rate
      FROM timed_requests)
GROUP BY ip
