WITH landings AS (
    SELECT message_id, count(*) AS landed, count(*) FILTER (NOT is_valid) AS quarantined
    FROM decoded_deliveries
    GROUP BY message_id
), loaded AS (
    SELECT message_id, CASE WHEN received_at < '2024-03-08' THEN 2 ELSE 3 END AS silver_run, user_id,
           make_timestamp(micros) AS event_timestamp, session_id, item_count AS item_rows,
           max(session_number) OVER (PARTITION BY user_id) AS total_sessions
    FROM queued_events
)
SELECT * FROM landings LEFT JOIN loaded USING (message_id)
