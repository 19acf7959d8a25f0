-- The analysts' view, without its audit time.
SELECT item_record_id AS event_item_id, event_id, item_id, item_name, item_list_name, item_list_id, item_category,
       item_brand, price, total_price, quantity, item_list_index AS position_in_list, has_discount, discount_amount,
       is_available AS in_stock, e.event_timestamp, e.user_id, session_id, e.event_date::VARCHAR AS event_date,
       hour(e.utc_time)::INT AS event_hour
FROM event_items JOIN session_events e USING (event_id)
WHERE item_list_name IS NOT NULL
