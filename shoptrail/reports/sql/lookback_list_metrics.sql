SELECT as_of, item_list_name, sum(is_impression)::BIGINT AS impressions, sum(is_view)::BIGINT AS views,
       views / nullif(impressions, 0) AS ctr, count(DISTINCT user_id) AS users
FROM (SELECT DISTINCT event_date AS as_of, item_list_name FROM event_items) JOIN event_items USING (item_list_name)
WHERE event_date BETWEEN as_of - 6 AND as_of
GROUP BY as_of, item_list_name
