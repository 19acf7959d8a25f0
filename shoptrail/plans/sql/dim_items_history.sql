WITH flagged AS (
    SELECT item_id, event_timestamp,
           struct_pack(item_name, item_brand, item_category, item_category2, item_category3, item_category4,
                       item_category5) AS shown,
           row_number() OVER in_order AS place,
           shown IS DISTINCT FROM lag(shown) OVER in_order AS differs
    FROM event_items
    WHERE item_id IS NOT NULL
    WINDOW in_order AS (PARTITION BY item_id ORDER BY event_timestamp, message_id, event_id, item_record_id)
), numbered AS (
    SELECT *, sum(differs::INT) OVER (PARTITION BY item_id ORDER BY place)::INT AS version FROM flagged
), versions AS (
    SELECT item_id, version, shown, min(event_timestamp) AS valid_from, count(*) AS item_rows FROM numbered GROUP BY ALL
)
SELECT item_id, version, shown.*, valid_from, lead(valid_from) OVER (PARTITION BY item_id ORDER BY version) AS valid_to,
       valid_to IS NULL AS is_current, item_rows
FROM versions
