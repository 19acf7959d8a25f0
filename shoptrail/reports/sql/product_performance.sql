SELECT item_id, sum(is_impression)::BIGINT AS impressions, sum(is_view)::BIGINT AS views,
       sum(is_checkout)::BIGINT AS checkouts, sum(is_purchase)::BIGINT AS purchases,
       purchases / nullif(views, 0) AS conversion, sum(earned) AS revenue,
       row_number() OVER (ORDER BY purchases DESC, item_id) AS product_rank
FROM event_items
WHERE item_id IS NOT NULL
GROUP BY item_id
