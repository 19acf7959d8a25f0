WITH orders AS (FROM session_events WHERE event_name = 'purchase')
SELECT event_id, user_id, event_timestamp AS checkout_at,
       (SELECT count(*) FROM silver_items i WHERE i.event_id = c.event_id) AS item_rows,
       (SELECT coalesce(sum(price::DECIMAL(28, 4) * quantity), 0) FROM silver_items i WHERE i.event_id = c.event_id)
           AS basket_value,
       (SELECT min(o.event_timestamp) FROM orders o
        WHERE o.user_id = c.user_id AND o.utc_time > c.utc_time AND o.utc_time <= c.utc_time + INTERVAL 7 DAY)
           AS recovered_at
FROM session_events c
WHERE event_name = 'begin_checkout' AND NOT EXISTS (
    FROM orders o WHERE o.user_id = c.user_id AND o.session_number = c.session_number AND o.utc_time >= c.utc_time
)
