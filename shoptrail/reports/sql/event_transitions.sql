SELECT from_event, to_event, count(*) AS transitions,
       transitions / sum(transitions) OVER (PARTITION BY from_event) AS probability, avg(pause) / 1e6 AS mean_seconds
FROM (
    SELECT event_name AS from_event, lead(event_name) OVER in_session AS to_event,
           lead(epoch_us(utc_time)) OVER in_session - epoch_us(utc_time) AS pause
    FROM session_events
    WINDOW in_session AS (PARTITION BY user_id, session_number ORDER BY place)
    UNION ALL
    SELECT NULL, entry_event, NULL FROM user_visits
)
GROUP BY from_event, to_event
