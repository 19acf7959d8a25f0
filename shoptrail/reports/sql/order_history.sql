SELECT event_id, e.user_id, row_number() OVER (PARTITION BY e.user_id ORDER BY place) AS order_number,
       e.event_timestamp AS ordered_at, e.platform, count(item_record_id) AS item_rows,
       coalesce(sum(earned), 0) AS order_value
FROM session_events e LEFT JOIN event_items USING (event_id)
WHERE e.event_name = 'purchase'
GROUP BY event_id, e.user_id, place, e.event_timestamp, e.platform
