WITH attempts AS (
    SELECT *, row_number() OVER (PARTITION BY user_id, action ORDER BY place) AS n,
           count(*) OVER (PARTITION BY user_id, action) AS last_n
    FROM timed_events WHERE user_id IS NOT NULL
)
SELECT e.source_file, e.pos, e.user_id, e.action, e.event_time AS failed_at, r.event_time AS recovered_at,
       epoch_us(r.event_time) - epoch_us(e.event_time) AS recovery_micros,
       coalesce(r.n - 1, e.last_n) - e.n AS further_errors
FROM (SELECT * FROM attempts WHERE failed) e
ASOF LEFT JOIN (SELECT * FROM attempts WHERE NOT failed) r
    ON r.user_id = e.user_id AND r.action = e.action AND r.n > e.n
