WITH first_load AS (
    SELECT event_id, left(md5(user_id || '_' || sum(opens) OVER (PARTITION BY user_id ORDER BY utc_time)), 16) AS id
    FROM (
        SELECT *, coalesce(utc_time > lag(utc_time) OVER by_user + INTERVAL 30 MINUTE, true)::INT AS opens
        FROM dated_events
        WHERE received_at < TIMESTAMPTZ '2024-02-12 00:00:00+00'
        WINDOW by_user AS (PARTITION BY user_id ORDER BY utc_time)
    )
)
SELECT event_id, user_id, event_date::VARCHAR AS event_date, session_id, first_load.id AS previous_session_id
FROM session_events LEFT JOIN first_load USING (event_id)
