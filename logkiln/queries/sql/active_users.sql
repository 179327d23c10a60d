WITH active AS (
    SELECT DISTINCT user_id, day, min(day) OVER (PARTITION BY user_id) AS first_day
    FROM timed_events WHERE user_id IS NOT NULL
)
SELECT d.day, count(DISTINCT user_id) FILTER (a.day = d.day) AS users_1d,
       count(DISTINCT user_id) FILTER (a.day > d.day - 7) AS users_7d, count(DISTINCT user_id) AS users_28d,
       count(DISTINCT user_id) FILTER (first_day = d.day) AS new_users
FROM (SELECT DISTINCT day FROM active) d JOIN active a ON a.day BETWEEN d.day - 27 AND d.day
GROUP BY ALL
