SELECT message_id, receipt_handle, is_valid,
       CASE WHEN document IS NULL THEN 'not_json'
            WHEN NOT is_object THEN 'not_object'
            WHEN NOT is_valid THEN concat_ws(',',
                CASE WHEN micros IS NULL THEN 'event_timestamp' END,
                CASE WHEN user_id IS NULL THEN 'user_id' END,
                CASE WHEN event_name IS NULL THEN 'event_name' END,
                CASE WHEN platform IS NULL THEN 'platform' END)
       END AS reasons
FROM decoded_deliveries
