WITH landed AS (
    SELECT message_id FROM decoded_files WHERE message_id IS NOT NULL
), staged AS (
    SELECT 'queue' AS stage, message_id,
           message_id NOT IN (FROM landed UNION SELECT message_id FROM silver_events) AS waits
    FROM queue_messages
    UNION ALL
    SELECT 'bronze', message_id, message_id NOT IN (SELECT message_id FROM silver_events) FROM landed
)
SELECT stage, count(DISTINCT message_id) AS messages, count(DISTINCT message_id) FILTER (waits) AS pending,
       count(*) FILTER (waits) AS pending_copies
FROM (SELECT unnest(['queue', 'bronze']) AS stage) LEFT JOIN staged USING (stage)
GROUP BY ALL
