-- The earliest valid delivery of each queued message, with its session among them.
SELECT *,
       sum(opens_session) OVER (PARTITION BY user_id ORDER BY micros)::INT AS session_number,
       left(md5(user_id || '_' || session_number), 16) AS session_id
FROM (
    SELECT *, coalesce(micros - lag(micros) OVER (PARTITION BY user_id ORDER BY micros) > 1800000000, true)::INT
               AS opens_session
    FROM (
        SELECT * FROM counted_deliveries
        WHERE is_valid
        QUALIFY row_number() OVER (PARTITION BY message_id ORDER BY received_at, body) = 1
    )
)
