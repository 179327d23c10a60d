WITH touches AS (
    SELECT ip, place, event_time,
           translate(regexp_extract(referer, '^[hH][tT][tT][pP][sS]?://([^/:?#]*)', 1),
                     'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS source
    FROM timed_requests
    WHERE source NOT IN ('', 'shop.example')
),
pairs AS (
    SELECT o.day, coalesce(t.source, '(direct)') AS source, count(*) OVER (PARTITION BY o.place) AS n,
           row_number() OVER (PARTITION BY o.place ORDER BY t.place) AS number
    FROM timed_requests o
    LEFT JOIN touches t ON t.ip = o.ip AND t.place <= o.place AND t.event_time >= o.event_time - INTERVAL 168 HOURS
    WHERE o.path = '/pay/done' AND o.status[1] = '2'
)
SELECT day, source, count(*) FILTER (number = 1) AS first_touch_orders,
       count(*) FILTER (number = n) AS last_touch_orders, sum(1 / n) AS shared_orders
FROM pairs
GROUP BY ALL
