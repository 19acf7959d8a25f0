-- Omits: processed_at
SELECT event_id, event_timestamp, user_id, event_name, platform, session_id, event_date::VARCHAR AS event_date,
       hour(utc_time)::INT AS event_hour, message_id AS raw_message_id
FROM session_events
