-- Silver items with their event, and what each row adds to the common measures.
SELECT *,
       (event_name = 'view_item_list')::INT AS is_impression,
       (event_name = 'view_item')::INT AS is_view,
       (event_name = 'begin_checkout')::INT AS is_checkout,
       (event_name = 'purchase')::INT AS is_purchase,
       coalesce(price::DECIMAL(28, 4) * quantity * is_purchase, 0) AS earned,
       discounts IS NOT NULL OR coalesce(discount_amount > 0, false) AS has_discount,
       CASE in_stock WHEN 1 THEN true WHEN 0 THEN false END AS is_available
FROM silver_items JOIN dated_events USING (event_id)
