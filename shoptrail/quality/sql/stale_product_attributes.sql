SELECT * FROM (
    SELECT item_sk, attribute, item_id, stored ->> attribute AS stored_value, latest ->> attribute AS latest_value,
           seen_at
    FROM (
        SELECT item_sk, item_id, to_json(d) AS stored, to_json(p) AS latest, event_timestamp AS seen_at,
               unnest(['item_name', 'item_brand', 'item_category', 'item_category2', 'item_category3',
                       'item_category4', 'item_category5']) AS attribute
        FROM dim_items d JOIN latest_products p USING (item_id)
        WHERE is_current
    )
)
WHERE stored_value IS DISTINCT FROM latest_value
