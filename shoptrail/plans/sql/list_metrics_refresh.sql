SELECT event_date, item_list_name, sum(is_impression)::BIGINT AS impressions, sum(is_view)::BIGINT AS views,
       count(DISTINCT user_id) AS users, sum(earned) AS revenue,
       bool_or(received_at >= TIMESTAMPTZ '2024-02-12 00:00:00+00') AS refreshed
FROM event_items
WHERE item_list_name IS NOT NULL
GROUP BY ALL
