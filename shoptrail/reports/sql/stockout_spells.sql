SELECT item_id, row_number() OVER (PARTITION BY item_id ORDER BY times_available)::INT AS spell,
       min(event_timestamp) AS started_at, max(event_timestamp) AS last_seen_at,
       max(next_at) FILTER (next_available) AS restocked_at, sum(is_impression)::BIGINT AS impressions,
       count(DISTINCT user_id) AS users
FROM (
    SELECT *, sum(in_stock) OVER in_order AS times_available, lead(is_available) OVER in_order AS next_available,
           lead(event_timestamp) OVER in_order AS next_at
    FROM event_items
    WHERE item_id IS NOT NULL AND is_available IS NOT NULL
    WINDOW in_order AS (PARTITION BY item_id ORDER BY event_timestamp, message_id, event_id, item_record_id)
)
WHERE NOT is_available
GROUP BY item_id, times_available
