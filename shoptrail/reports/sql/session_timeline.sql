SELECT event_id, user_id, event_timestamp,
       lag(event_timestamp) OVER (PARTITION BY user_id ORDER BY place) AS previous_event_at,
       opens_session = 1 AS is_session_start, session_number, session_id
FROM session_events
