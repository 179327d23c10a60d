WITH paused AS (
    SELECT *, epoch_us(event_time) - lag(epoch_us(event_time)) OVER (PARTITION BY user_id ORDER BY place) AS pause
    FROM timed_events WHERE user_id IS NOT NULL
)
SELECT user_id, min(event_time) AS started_at, max(event_time) AS ended_at, count(*) AS events,
       count(*) FILTER (failed) AS error_events
FROM (SELECT *, count(*) FILTER (pause > 1800000000) OVER (PARTITION BY user_id ORDER BY place) AS spell FROM paused)
GROUP BY user_id, spell
