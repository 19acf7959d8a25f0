-- Omits: event_id, received_at
SELECT message_id, make_timestamp(micros) AS event_timestamp, micros AS event_timestamp_micros, user_id, event_name,
       platform, TRY_CAST(document ->> '$.body.replay_timestamp' AS TIMESTAMPTZ) AS replay_timestamp
FROM first_files ANTI JOIN silver_events USING (message_id)
