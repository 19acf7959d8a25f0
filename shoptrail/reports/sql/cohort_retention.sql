WITH weekly AS (
    SELECT *, date_trunc('week', event_date)::DATE AS week, min(week) OVER (PARTITION BY user_id) AS cohort_week
    FROM dated_events
)
SELECT cohort_week, ((week - cohort_week) // 7)::INT AS weeks_since, cohort_users, count(DISTINCT user_id)
           AS active_users,
       count(DISTINCT user_id) FILTER (event_name = 'purchase') AS buyers, active_users / cohort_users AS retention
FROM weekly JOIN (SELECT cohort_week, count(DISTINCT user_id) AS cohort_users FROM weekly GROUP BY ALL)
    USING (cohort_week)
GROUP BY cohort_week, week, cohort_users
