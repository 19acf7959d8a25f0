SELECT message_id, receipt_handle, received_at, body
FROM queue_messages ANTI JOIN silver_events USING (message_id)
QUALIFY row_number() OVER (PARTITION BY message_id ORDER BY received_at, receipt_handle) = 1
