SELECT *, views / nullif(impressions, 0) AS ctr,
       sum(views) OVER (PARTITION BY item_list_name ORDER BY position_in_list)
           / nullif(sum(views) OVER (PARTITION BY item_list_name), 0) AS cumulative_view_share
FROM (
    SELECT item_list_name, item_list_index AS position_in_list, sum(is_impression)::BIGINT AS impressions,
           sum(is_view)::BIGINT AS views
    FROM event_items
    WHERE item_list_name IS NOT NULL AND is_impression + is_view = 1
    GROUP BY ALL
)
