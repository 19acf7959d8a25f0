-- Omits: item_sk
SELECT item_sk AS stored_sk,
       stored.* EXCLUDE (item_sk) REPLACE (greatest(last_seen_at, event_timestamp) AS last_seen_at)
FROM dim_items stored LEFT JOIN latest_products seen ON stored.item_id = seen.item_id AND is_current
UNION ALL
SELECT NULL, item_id, item_name, item_brand, item_category, item_category2, item_category3, item_category4,
       item_category5, first_shown_at, event_timestamp, true
FROM latest_products ANTI JOIN (FROM dim_items WHERE is_current) USING (item_id)
