SELECT 'silver' AS layer, 'silver_events' AS table_name, count(*) AS row_count FROM silver_events
UNION ALL SELECT 'silver', 'silver_items', count(*) FROM silver_items
UNION ALL SELECT 'gold', 'fact_events', 0
UNION ALL SELECT 'gold', 'fact_event_items', 0
UNION ALL SELECT 'gold', 'dim_items', count(*) FROM dim_items
UNION ALL SELECT 'gold', 'dim_users', count(*) FROM dim_users
