SELECT *, rows_before + rows_inserted AS rows_after, 0::BIGINT AS rerun_inserted
FROM (
    SELECT 'fact_events' AS table_name, 0::BIGINT AS rows_before, count(*) AS rows_inserted FROM silver_events
    UNION ALL
    SELECT 'fact_event_items', 0, count(*) FROM event_items
    UNION ALL
    SELECT 'dim_items', (SELECT count(*) FROM dim_items), count(DISTINCT item_id)
    FROM event_items ANTI JOIN (FROM dim_items WHERE is_current) USING (item_id)
    UNION ALL
    SELECT 'dim_users', (SELECT count(*) FROM dim_users), count(DISTINCT user_id)
    FROM silver_events ANTI JOIN (FROM dim_users WHERE is_current) USING (user_id)
)
