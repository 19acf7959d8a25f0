SELECT message_id, copies AS bronze_copies, coalesce(len(document -> '$.body.items[*]'), 0) AS bronze_items,
       coalesce(stored_events, 0) AS loaded_events, coalesce(stored_items, 0) AS loaded_items,
       CASE WHEN loaded_events = 0 THEN 'not_loaded' WHEN loaded_events > 1 THEN 'doubled'
            WHEN loaded_items <> bronze_items THEN 'items_differ' ELSE 'ok' END AS status
FROM first_files
LEFT JOIN (SELECT message_id, count(*) AS stored_events FROM silver_events GROUP BY ALL) USING (message_id)
LEFT JOIN (SELECT message_id, count(*) AS stored_items FROM event_items GROUP BY ALL) USING (message_id)
