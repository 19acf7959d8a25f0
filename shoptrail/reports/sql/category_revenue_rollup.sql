SELECT depth, path[1] AS item_category, path[2] AS item_category2, path[3] AS item_category3, path[4] AS item_category4,
       path[5] AS item_category5, count(*) AS purchases, sum(quantity)::BIGINT AS units,
       count(DISTINCT user_id) AS buyers, sum(earned) AS revenue, coalesce(sum(item_refund), 0) AS refunds
FROM (
    SELECT depth, [item_category, item_category2, item_category3, item_category4, item_category5][:depth] AS path,
           quantity, user_id, earned, item_refund
    FROM (SELECT *, unnest([0, 1, 2, 3, 4, 5]) AS depth FROM event_items WHERE is_purchase = 1)
)
GROUP BY depth, path
