-- Each product's latest item row, and the time of its first.
SELECT *, min(event_timestamp) OVER (PARTITION BY item_id) AS first_shown_at
FROM event_items
WHERE item_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY item_id ORDER BY event_timestamp DESC, message_id DESC, event_id DESC, item_record_id DESC
) = 1
