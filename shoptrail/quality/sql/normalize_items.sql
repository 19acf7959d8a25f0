SELECT message_id, receipt_handle, encoding, item_count::INT AS item_count,
       is_broken OR encoding = 'other' AS errors_parsing_items, CASE WHEN is_broken THEN items_text END AS kept_text
FROM (SELECT *, encoding = 'text' AND items_text NOT IN (FROM unbroken_texts) AS is_broken FROM counted_deliveries)
WHERE is_object
