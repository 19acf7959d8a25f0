SELECT message_id, receipt_handle, document IS NULL AS parse_error, CASE WHEN parse_error THEN body END AS raw_body,
       micros AS event_timestamp_micros, user_id, event_name, platform,
       TRY_CAST(document ->> '$.replay_timestamp' AS TIMESTAMPTZ) AS replay_timestamp,
       make_timestamp(TRY_CAST(regexp_extract(attributes['SentTimestamp'], '^\d{1,14}$') AS BIGINT) * 1000) AS sent_at,
       TRY_CAST(regexp_extract(attributes['ApproximateReceiveCount'], '^\d{1,9}$') AS INT) AS receive_count,
       message_attributes['app_build'].StringValue AS app_build
FROM decoded_deliveries
