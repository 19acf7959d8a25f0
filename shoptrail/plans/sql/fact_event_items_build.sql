SELECT item_record_id AS event_item_id, event_id, item_id, item_name, item_list_name, item_list_id, item_category,
       item_brand, price, total_price, quantity, item_list_index AS position_in_list, has_discount, discount_amount,
       is_available AS in_stock
FROM event_items
