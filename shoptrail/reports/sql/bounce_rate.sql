SELECT session_date, count(*) AS sessions, count(*) FILTER (events = 1) AS bounces, bounces / sessions AS bounce_rate
FROM user_visits
GROUP BY session_date
