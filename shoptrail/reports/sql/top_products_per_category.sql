SELECT item_category, row_number() OVER (PARTITION BY item_category ORDER BY sum(earned) DESC, item_id)::INT
           AS category_rank,
       item_id, count(*) AS purchases, sum(quantity)::BIGINT AS units, sum(earned) AS revenue
FROM event_items
WHERE item_id IS NOT NULL AND is_purchase = 1
GROUP BY item_category, item_id
QUALIFY category_rank <= 10
