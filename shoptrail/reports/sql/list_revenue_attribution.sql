SELECT credited AS item_list_name, count(*) AS purchases, count(DISTINCT user_id) AS buyers, sum(earned) AS revenue
FROM (
    SELECT bought.user_id, bought.earned, opened.item_list_name AS credited
    FROM (FROM event_items WHERE is_purchase = 1) bought
    LEFT JOIN (FROM event_items WHERE is_view = 1 AND item_list_name IS NOT NULL) opened
        ON opened.user_id = bought.user_id AND opened.item_id = bought.item_id
        AND opened.utc_time BETWEEN bought.utc_time - INTERVAL 7 DAY AND bought.utc_time
    QUALIFY row_number() OVER (PARTITION BY bought.item_record_id ORDER BY opened.utc_time DESC, credited) = 1
)
GROUP BY ALL
