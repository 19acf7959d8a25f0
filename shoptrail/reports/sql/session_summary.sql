SELECT user_id, session_id, started_at, ended_at, duration_micros, first_platform AS platform, entry_event, exit_event,
       events, coalesce(products, 0) AS products_viewed, coalesce(amount, 0) AS revenue, orders > 0 AS converted
FROM user_visits
LEFT JOIN (
    SELECT e.user_id, session_id, count(DISTINCT item_id) FILTER (is_view = 1) AS products, sum(earned) AS amount
    FROM event_items JOIN session_events e USING (event_id)
    GROUP BY ALL
) USING (user_id, session_id)
