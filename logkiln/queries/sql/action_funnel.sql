WITH RECURSIVE funnel (step, action) AS (
    VALUES (1, 'view_item'), (2, 'add_to_basket'), (3, 'start_payment'), (4, 'confirm_order')
), steps AS (
    SELECT session_id, step, day, place, epoch_us(event_time) AS micros
    FROM timed_events JOIN funnel USING (action)
    WHERE session_id IS NOT NULL AND NOT failed
), reached AS (
    SELECT session_id, 1 AS step, min(day) AS day, min(micros) AS began, min(micros) AS micros, min(place) AS place
    FROM steps WHERE step = 1 GROUP BY session_id
    UNION ALL
    SELECT r.session_id, s.step, r.day, r.began, min(s.micros), min(s.place)
    FROM reached r JOIN steps s ON s.session_id = r.session_id AND s.step = r.step + 1 AND s.place > r.place
    GROUP BY ALL
), days AS (
    SELECT day, count(*) AS entered, unnest(range(1, 5))::INT AS step FROM reached WHERE reached.step = 1 GROUP BY day
)
SELECT day, step, action, count(session_id) AS sessions, sessions / entered AS share,
       avg(micros - began) / 1e6 AS mean_seconds
FROM days JOIN funnel USING (step) LEFT JOIN reached USING (day, step)
GROUP BY day, step, action, entered
