-- Decoded deliveries with the number and the ids of their items.
SELECT decoded_deliveries.*,
       CASE WHEN encoding = 'array' THEN json_array_length(document, '$.items')::BIGINT ELSE coalesce(len(ids), 0) END
           AS item_count,
       CASE WHEN encoding = 'array' THEN document ->> '$.items[*].item_id' ELSE ids END AS item_ids
FROM decoded_deliveries
LEFT JOIN (SELECT items_text, list(fields['item_id']) AS ids FROM text_objects GROUP BY ALL) USING (items_text)
