SELECT item_brand, count(*) AS item_rows, sum(quantity)::BIGINT AS units, count(DISTINCT user_id) AS users,
       sum(earned) AS amount
FROM event_items
WHERE event_name = 'purchase' AND platform = 'IOS'
GROUP BY ALL
