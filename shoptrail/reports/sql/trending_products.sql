SELECT item_id, count(*) FILTER (age BETWEEN 0 AND 6) AS recent_views, count(*) FILTER (age BETWEEN 7 AND 13)
           AS earlier_views,
       recent_views - earlier_views AS gain, gain / nullif(earlier_views, 0) AS growth,
       row_number() OVER (ORDER BY gain DESC, item_id)::INT AS trend_rank
FROM (
    SELECT *, (SELECT make_timestamp(epoch_us(max(received_at)))::DATE FROM silver_events) - event_date AS age
    FROM event_items
)
WHERE item_id IS NOT NULL AND is_view = 1
GROUP BY item_id
HAVING gain > 0
QUALIFY trend_rank <= 100
