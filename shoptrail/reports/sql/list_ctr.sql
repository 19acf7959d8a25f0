SELECT item_list_name, sum(is_impression)::BIGINT AS impressions, sum(is_view)::BIGINT AS views,
       views / nullif(impressions, 0) AS ctr
FROM event_items
WHERE item_list_name IS NOT NULL
GROUP BY item_list_name
