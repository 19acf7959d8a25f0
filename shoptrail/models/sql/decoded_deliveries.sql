-- Queue deliveries with their body as JSON, its validity, and the state of its items.
SELECT *,
       CASE WHEN json_valid(body) THEN body::JSON END AS document,
       coalesce(json_type(document) = 'OBJECT', false) AS is_object,
       CASE WHEN regexp_full_match(document ->> '$.event_timestamp', '\d{1,17}')
            THEN (document ->> '$.event_timestamp')::BIGINT END AS micros,
       document ->> '$.user_id' AS user_id,
       document ->> '$.event_name' AS event_name,
       document ->> '$.platform' AS platform,
       micros IS NOT NULL AND user_id IS NOT NULL AND event_name IS NOT NULL AND platform IS NOT NULL AS is_valid,
       CASE coalesce(json_type(document, '$.items'), 'NULL')
            WHEN 'NULL' THEN 'none' WHEN 'ARRAY' THEN 'array' WHEN 'VARCHAR' THEN 'text' ELSE 'other' END AS encoding,
       CASE WHEN encoding = 'text' THEN document ->> '$.items' END AS items_text
FROM queue_messages
