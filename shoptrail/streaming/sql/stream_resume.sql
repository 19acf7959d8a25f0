SELECT 'bronze' AS table_name, count(*) AS row_count FROM queue_messages
UNION ALL SELECT 'quarantine', count(*) FROM decoded_deliveries WHERE NOT is_valid
UNION ALL SELECT unnest(['silver_events', 'fact_events']), (SELECT count(*) FROM queued_events)
UNION ALL SELECT unnest(['silver_items', 'fact_event_items']),
    (SELECT coalesce(sum(item_count), 0)::BIGINT FROM queued_events)
UNION ALL SELECT 'dim_items', count(DISTINCT item_id) FROM (SELECT unnest(item_ids) AS item_id FROM queued_events)
UNION ALL SELECT 'dim_users', count(DISTINCT user_id) FROM queued_events
