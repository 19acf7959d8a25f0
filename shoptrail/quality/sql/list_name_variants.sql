SELECT *, first(item_list_name) OVER (
           PARTITION BY strip_accents(lower(trim(item_list_name))) ORDER BY item_rows DESC, item_list_name
       ) AS usual_name
FROM (SELECT item_list_name, count(*) AS item_rows FROM event_items GROUP BY ALL)
QUALIFY item_list_name <> usual_name
