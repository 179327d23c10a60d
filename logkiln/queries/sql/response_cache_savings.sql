WITH cacheable AS (
    SELECT url, route, size, response_time, epoch(event_time)::BIGINT AS second,
           row_number() OVER (PARTITION BY url, event_time ORDER BY place) = 1 AS is_first,
           unnest([60, 600, 3600]) AS lifetime_seconds
    FROM timed_requests
    WHERE method = 'GET' AND status = '200'
), stored AS (
    SELECT url, lifetime_seconds, true AS is_first, true AS is_miss,
           unnest(list_reduce(seconds, lambda so_far, next:
               if(next[1] - so_far[-1] < lifetime_seconds, so_far, so_far || next))) AS second
    FROM (SELECT url, lifetime_seconds, list([second] ORDER BY second) AS seconds FROM cacheable GROUP BY ALL)
)
SELECT lifetime_seconds, route, count(*) AS requests, count(*) - count(is_miss) AS hits, hits / count(*) AS hit_share,
       coalesce(sum(size) FILTER (is_miss IS NULL), 0)::BIGINT AS saved_bytes,
       coalesce(sum(response_time) FILTER (is_miss IS NULL), 0) AS saved_seconds
FROM cacheable LEFT JOIN stored USING (url, lifetime_seconds, second, is_first)
GROUP BY lifetime_seconds, route
