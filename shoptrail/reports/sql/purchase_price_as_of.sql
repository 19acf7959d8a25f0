SELECT item_record_id, bought.item_id, bought.event_timestamp AS purchased_at, price, listed_price, listed_at,
       price::DECIMAL(38, 4) - listed_price AS price_difference
FROM (FROM event_items WHERE is_purchase = 1) bought
ASOF LEFT JOIN (
    SELECT item_id, event_timestamp AS listed_at, min(price) AS listed_price
    FROM event_items
    WHERE is_impression = 1 AND price IS NOT NULL AND item_id IS NOT NULL
    GROUP BY ALL
) listed ON bought.item_id = listed.item_id AND bought.event_timestamp >= listed_at
