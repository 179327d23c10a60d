WITH weekly AS (
    SELECT route, week, count(*) AS requests,
           list(exact_latency ORDER BY exact_latency)[(count(*) + 1) // 2] AS median
    FROM timed_requests GROUP BY route, week
)
SELECT w.route, w.week, w.requests, w.median::DOUBLE AS median, coalesce(p.requests, 0) AS previous_requests,
       p.median::DOUBLE AS previous_median, w.median::DOUBLE / nullif(p.median, 0) AS ratio,
       coalesce(w.requests >= 10 AND p.requests >= 10 AND p.median > 0 AND 2 * w.median >= 3 * p.median, false)
           AS regressed
FROM weekly w LEFT JOIN weekly p ON p.route = w.route AND p.week = w.week - 7
