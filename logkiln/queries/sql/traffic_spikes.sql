WITH counts AS (
    SELECT route, floor(epoch(event_time) / 3600)::BIGINT AS h, count(*) AS requests FROM timed_requests GROUP BY ALL
), history AS (
    SELECT c.route, c.h, c.requests, coalesce(earlier.requests, 0) AS seen,
           median(coalesce(earlier.requests, 0)) OVER (PARTITION BY c.route, c.h) AS baseline
    FROM (SELECT *, h - 24 * unnest(range(1, 8)) AS earlier_h FROM counts) c
    LEFT JOIN counts earlier ON earlier.route = c.route AND earlier.h = c.earlier_h
    WHERE floor(c.earlier_h / 24) IN (SELECT floor(h / 24) FROM counts)
)
SELECT route, to_timestamp(h * 3600) AS hour, requests, baseline, median(abs(seen - baseline)) AS spread,
       (requests - baseline) / greatest(spread, 1) AS score
FROM history
GROUP BY route, h, requests, baseline
HAVING requests >= 10 AND count(*) >= 3 AND score > 5
