WITH screened AS (
    SELECT message_id, received_at, message_attributes['app_build'].StringValue AS app_build,
           message_id NOT IN (SELECT message_id FROM decoded_deliveries WHERE is_valid) AS is_lost,
           CASE WHEN document IS NULL THEN ['not_json']
                WHEN NOT is_object THEN ['not_object']
                ELSE list_where(['event_timestamp', 'user_id', 'event_name', 'platform'],
                                [micros IS NULL, user_id IS NULL, event_name IS NULL, platform IS NULL])
           END AS reasons
    FROM decoded_deliveries
)
SELECT app_build, reason, count(*) AS deliveries, count(DISTINCT message_id) FILTER (is_lost) AS lost_messages,
       max(received_at) AS last_received_at
FROM (SELECT *, unnest(reasons) AS reason FROM screened)
GROUP BY ALL
