-- Silver events with their session, their place among the user's events, and the user's next event.
SELECT *,
       sum(opens_session) OVER (PARTITION BY user_id ORDER BY place)::BIGINT AS session_number,
       left(md5(user_id || '_' || session_number), 16) AS session_id
FROM (
    SELECT *,
           row_number() OVER by_user AS place,
           lead(event_id) OVER by_user AS next_event_id,
           coalesce(epoch_us(utc_time) - lag(epoch_us(utc_time)) OVER by_user > 1800000000, true)::INT AS opens_session
    FROM dated_events
    WINDOW by_user AS (PARTITION BY user_id ORDER BY event_timestamp, message_id, event_id)
)
