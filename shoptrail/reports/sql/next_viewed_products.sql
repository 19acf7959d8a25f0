WITH steps AS (
    SELECT event_id, lead(event_id) OVER (PARTITION BY user_id, session_number ORDER BY place) AS next_view_id
    FROM session_events
    WHERE event_name = 'view_item'
)
SELECT a.item_id, row_number() OVER (PARTITION BY a.item_id ORDER BY count(*) DESC, b.item_id)::INT AS next_rank,
       b.item_id AS next_item_id, count(*) AS moves
FROM steps JOIN event_products a USING (event_id) JOIN event_products b ON b.event_id = next_view_id
WHERE a.item_id <> b.item_id
GROUP BY a.item_id, b.item_id
QUALIFY next_rank <= 5
