SELECT item_list_name, count(*) AS interactions,
       row_number() OVER (ORDER BY interactions DESC, item_list_name)::INT AS list_rank
FROM event_items
WHERE item_list_name IS NOT NULL
GROUP BY item_list_name
