WITH cohorts AS (
    SELECT user_id, min(week) AS cohort_week, min(week) IS NOT DISTINCT FROM min(week) FILTER (failed) AS met_error
    FROM timed_events WHERE user_id IS NOT NULL GROUP BY user_id
), sized AS (SELECT *, count(*) OVER (PARTITION BY cohort_week, met_error) AS cohort_size FROM cohorts)
SELECT cohort_week, met_error, ((week - cohort_week) // 7)::INT AS weeks_later, count(DISTINCT user_id) AS users,
       cohort_size, users / cohort_size AS retention
FROM timed_events JOIN sized USING (user_id)
GROUP BY cohort_week, met_error, weeks_later, cohort_size
