SELECT route, method, len(times) AS requests, times[(50 * len(times) + 99) // 100] AS p50,
       times[(95 * len(times) + 99) // 100] AS p95, times[(99 * len(times) + 99) // 100] AS p99,
       list_avg(times) AS mean_response_time, times[-1] AS max_response_time
FROM (SELECT route, method, list(response_time ORDER BY response_time) AS times FROM requests GROUP BY ALL)
