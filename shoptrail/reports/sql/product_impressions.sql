SELECT item_id, count(*) AS impressions, count(DISTINCT user_id) AS users_reached,
       count(DISTINCT item_list_name) AS lists, avg(item_list_index) AS mean_position
FROM event_items
WHERE item_id IS NOT NULL AND is_impression = 1
GROUP BY ALL
