WITH events AS (
    SELECT user_id, epoch_us(utc_time) AS micros, true AS is_restored FROM dated_events
    UNION ALL
    SELECT user_id, micros, false FROM first_files ANTI JOIN silver_events USING (message_id)
), numbered AS (
    SELECT *, count(*) FILTER (pause > 1800000000) OVER (PARTITION BY user_id ORDER BY micros) AS visit
    FROM (SELECT *, micros - lag(micros) OVER (PARTITION BY user_id ORDER BY micros) AS pause FROM events)
), days AS (
    SELECT make_timestamp(micros)::DATE::VARCHAR AS event_date, count(*) FILTER (is_restored) AS rows_restored,
           count(*) FILTER (NOT is_restored) AS rows_added, count(DISTINCT (user_id, visit)) AS sessions
    FROM numbered
    GROUP BY ALL
), new_items AS (
    SELECT unnest(document -> '$.body.items[*]') ->> 'item_id' AS item_id
    FROM first_files ANTI JOIN event_items USING (message_id)
)
SELECT table_name, event_date, rows_restored, rows_added, rows_restored + rows_added AS rows_after, sessions
FROM (
    SELECT 'fact_events' AS table_name, * FROM days
    UNION ALL
    SELECT 'silver_events', * REPLACE (NULL AS sessions) FROM days
    UNION ALL
    SELECT 'silver_items', NULL, (SELECT count(*) FROM silver_items), count(*), NULL FROM new_items
    UNION ALL
    SELECT 'fact_event_items', NULL, (SELECT count(*) FROM event_items), count(*), NULL FROM new_items
    UNION ALL
    SELECT 'dim_items', NULL, (SELECT count(*) FROM dim_items), count(DISTINCT item_id), NULL
    FROM (SELECT item_id FROM event_items UNION SELECT item_id FROM new_items)
    ANTI JOIN (FROM dim_items WHERE is_current) USING (item_id)
    UNION ALL
    SELECT 'dim_users', NULL, (SELECT count(*) FROM dim_users), count(DISTINCT user_id), NULL
    FROM events ANTI JOIN (FROM dim_users WHERE is_current) USING (user_id)
)
