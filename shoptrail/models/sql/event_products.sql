-- The distinct products of each event.
SELECT DISTINCT event_id, event_name, item_id FROM event_items WHERE item_id IS NOT NULL
