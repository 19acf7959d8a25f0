SELECT event_id, message_id, first(event_id) OVER copies AS original_event_id, count(*) OVER copies AS group_size,
       CASE WHEN message_id = first(message_id) OVER copies THEN 'redelivered' ELSE 'resent' END AS cause
FROM silver_events
LEFT JOIN (SELECT event_id, list(item_id ORDER BY item_id) AS products FROM silver_items GROUP BY ALL) USING (event_id)
WINDOW copies AS (
    PARTITION BY user_id, event_timestamp, event_name, platform, products ORDER BY received_at, message_id, event_id
    ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING
)
QUALIFY event_id <> original_event_id
