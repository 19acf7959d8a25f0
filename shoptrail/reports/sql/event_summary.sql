SELECT event_name, count(*) AS event_count, count(DISTINCT user_id) AS unique_users,
       count(DISTINCT (user_id, session_number)) AS sessions, min(utc_time) AS first_event, max(utc_time) AS last_event
FROM session_events
GROUP BY ALL
