WITH due_events AS (
    SELECT * REPLACE (event_date::VARCHAR AS event_date), hour(utc_time) AS event_hour, message_id AS raw_message_id
    FROM session_events
), due_items AS (
    SELECT * REPLACE (is_available AS in_stock), item_record_id AS event_item_id, item_list_index AS position_in_list
    FROM event_items
), compared AS (
    SELECT 'fact_events' AS table_name, coalesce(o.event_id, n.event_id) AS fact_id, row_key, n.event_id AS due_event,
           concat_ws(',',
               if(o.event_timestamp IS DISTINCT FROM n.event_timestamp, 'event_timestamp', NULL),
               if(o.user_id IS DISTINCT FROM n.user_id, 'user_id', NULL),
               if(o.event_name IS DISTINCT FROM n.event_name, 'event_name', NULL),
               if(o.platform IS DISTINCT FROM n.platform, 'platform', NULL),
               if(o.session_id IS DISTINCT FROM n.session_id, 'session_id', NULL),
               if(o.event_date IS DISTINCT FROM n.event_date, 'event_date', NULL),
               if(o.event_hour IS DISTINCT FROM n.event_hour, 'event_hour', NULL),
               if(o.raw_message_id IS DISTINCT FROM n.raw_message_id, 'raw_message_id', NULL)) AS changed
    FROM old_fact_events o FULL JOIN due_events n ON o.event_id = n.event_id
    UNION ALL
    SELECT 'fact_event_items', coalesce(o.event_item_id, n.event_item_id), row_key, n.event_id,
           concat_ws(',',
               if(o.event_id IS DISTINCT FROM n.event_id, 'event_id', NULL),
               if(o.item_id IS DISTINCT FROM n.item_id, 'item_id', NULL),
               if(o.item_name IS DISTINCT FROM n.item_name, 'item_name', NULL),
               if(o.item_list_name IS DISTINCT FROM n.item_list_name, 'item_list_name', NULL),
               if(o.item_list_id IS DISTINCT FROM n.item_list_id, 'item_list_id', NULL),
               if(o.item_category IS DISTINCT FROM n.item_category, 'item_category', NULL),
               if(o.item_brand IS DISTINCT FROM n.item_brand, 'item_brand', NULL),
               if(o.price IS DISTINCT FROM n.price, 'price', NULL),
               if(o.total_price IS DISTINCT FROM n.total_price, 'total_price', NULL),
               if(o.quantity IS DISTINCT FROM n.quantity, 'quantity', NULL),
               if(o.position_in_list IS DISTINCT FROM n.position_in_list, 'position_in_list', NULL),
               if(o.has_discount IS DISTINCT FROM n.has_discount, 'has_discount', NULL),
               if(o.discount_amount IS DISTINCT FROM n.discount_amount, 'discount_amount', NULL),
               if(o.in_stock IS DISTINCT FROM n.in_stock, 'in_stock', NULL))
    FROM old_fact_event_items o FULL JOIN due_items n ON o.event_item_id = n.event_item_id
), decided AS (
    SELECT *, CASE WHEN row_key IS NULL THEN 'inserted'
                   WHEN due_event IS NULL OR row_key > min(row_key) OVER (PARTITION BY table_name, fact_id)
                       THEN 'deleted'
                   WHEN changed = '' THEN 'kept' ELSE 'updated' END AS action
    FROM compared
)
SELECT table_name, fact_id, row_key, action, if(action = 'updated', changed, NULL) AS changed_columns, session_id,
       event_date
FROM decided LEFT JOIN due_events ON event_id = if(action = 'deleted', NULL, due_event)
