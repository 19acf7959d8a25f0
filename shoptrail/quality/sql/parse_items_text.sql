SELECT message_id, ordinal, unnest(from_json(to_json(fields), '{
           "item_id": "VARCHAR", "item_name": "VARCHAR", "item_brand": "VARCHAR", "item_variant": "VARCHAR",
           "item_category": "VARCHAR", "item_category2": "VARCHAR", "item_category3": "VARCHAR",
           "item_category4": "VARCHAR", "item_category5": "VARCHAR", "price_in_usd": "VARCHAR", "price": "VARCHAR",
           "quantity": "VARCHAR", "item_revenue_in_usd": "VARCHAR", "item_revenue": "VARCHAR",
           "item_refund_in_usd": "VARCHAR", "item_refund": "VARCHAR", "coupon": "VARCHAR", "affiliation": "VARCHAR",
           "location_id": "VARCHAR", "item_list_id": "VARCHAR", "item_list_name": "VARCHAR",
           "item_list_index": "VARCHAR", "promotion_id": "VARCHAR", "promotion_name": "VARCHAR",
           "creative_name": "VARCHAR", "creative_slot": "VARCHAR"
       }')), param_count
FROM (
    SELECT message_id, items_text FROM decoded_deliveries
    WHERE encoding = 'text'
    QUALIFY row_number() OVER (PARTITION BY message_id ORDER BY received_at, body) = 1
) JOIN text_objects USING (items_text)
