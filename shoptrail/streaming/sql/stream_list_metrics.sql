SELECT date_trunc('hour', utc_time) AS hour_start, item_list_name, count(*) AS interactions,
       sum(is_impression)::BIGINT AS impressions, sum(is_view)::BIGINT AS views, views / nullif(impressions, 0) AS ctr,
       sum(earned) AS revenue
FROM event_items
WHERE item_list_name IS NOT NULL
GROUP BY hour_start, item_list_name
