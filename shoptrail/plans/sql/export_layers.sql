SELECT *, row_count AS distinct_keys
FROM (
    SELECT unnest(['silver_events', 'fact_events']) AS table_name, event_date::VARCHAR AS event_date, row_count
    FROM (SELECT event_date, count(*) AS row_count FROM dated_events GROUP BY ALL)
    UNION ALL SELECT 'silver_items', NULL, count(*) FROM silver_items
    UNION ALL SELECT 'fact_event_items', NULL, count(*) FROM event_items
    UNION ALL SELECT 'dim_items', NULL, count(*) FROM dim_items
    UNION ALL SELECT 'dim_users', NULL, count(*) FROM dim_users
)
