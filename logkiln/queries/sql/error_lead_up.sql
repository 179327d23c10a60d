SELECT first_action, second_action, third_action, count(*) AS occurrences, count(*) FILTER (failed) AS failures,
       failures / occurrences AS failure_rate, count(DISTINCT session_id) FILTER (failed) AS sessions
FROM (SELECT session_id, failed, lag(action, 2) OVER along AS first_action, lag(action) OVER along AS second_action,
             action AS third_action
      FROM timed_events WHERE session_id IS NOT NULL
      WINDOW along AS (PARTITION BY session_id ORDER BY place))
WHERE first_action IS NOT NULL
GROUP BY first_action, second_action, third_action
HAVING failures > 0
