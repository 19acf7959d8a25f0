SELECT message_id AS raw_message_id, make_timestamp(micros) AS event_timestamp, user_id, event_name, platform,
       session_id, event_timestamp::DATE::VARCHAR AS event_date, hour(event_timestamp)::INT AS event_hour,
       item_count AS item_rows, max(session_number) OVER (PARTITION BY user_id) AS total_sessions
FROM queued_events
