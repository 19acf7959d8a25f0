SELECT file_path, folder_date, message_id, document ->> '$.receipt_handle' AS receipt_handle,
       CASE WHEN message_id IS NOT NULL THEN row_number() OVER (PARTITION BY message_id ORDER BY file_path)::INT END
           AS delivery_number
FROM decoded_files
WHERE document IS NOT NULL
