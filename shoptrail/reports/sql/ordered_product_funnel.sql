WITH journeys AS (
    SELECT item_id, string_agg(list_position(steps, e.event_name)::VARCHAR, '' ORDER BY place) AS path
    FROM (SELECT *, ['view_item_list', 'view_item', 'begin_checkout', 'purchase'] AS steps FROM event_products)
    JOIN session_events e USING (event_id)
    GROUP BY item_id, user_id, session_number
)
SELECT item_id, count(*) AS listed, count(*) FILTER (path LIKE '%1%2%') AS viewed,
       count(*) FILTER (path LIKE '%1%2%3%') AS checked_out, count(*) FILTER (path LIKE '%1%2%3%4%') AS purchased
FROM journeys
WHERE path LIKE '%1%'
GROUP BY ALL
