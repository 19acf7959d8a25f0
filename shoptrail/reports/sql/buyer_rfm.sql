SELECT *,
       (1 + 5 * (rank() OVER (ORDER BY last_purchase_at) - 1) // count(*) OVER ())::INT AS recency_score,
       (1 + 5 * (rank() OVER (ORDER BY orders) - 1) // count(*) OVER ())::INT AS frequency_score,
       (1 + 5 * (rank() OVER (ORDER BY revenue) - 1) // count(*) OVER ())::INT AS money_score
FROM (
    SELECT e.user_id, max(e.event_timestamp) AS last_purchase_at, count(DISTINCT event_id) AS orders,
           coalesce(sum(earned), 0) AS revenue
    FROM silver_events e LEFT JOIN event_items USING (event_id)
    WHERE e.event_name = 'purchase'
    GROUP BY ALL
)
