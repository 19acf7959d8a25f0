WITH baskets AS (
    SELECT event_id, item_id, count(*) OVER (PARTITION BY item_id) AS holding FROM event_products
    WHERE event_name = 'purchase'
)
SELECT a.item_id, b.item_id AS other_item_id, count(*) AS together, together / a.holding AS confidence,
       confidence / (b.holding / (SELECT count(DISTINCT event_id) FROM baskets)) AS lift
FROM baskets a JOIN baskets b ON a.event_id = b.event_id AND a.item_id <> b.item_id
GROUP BY a.item_id, b.item_id, a.holding, b.holding
HAVING together >= 2
