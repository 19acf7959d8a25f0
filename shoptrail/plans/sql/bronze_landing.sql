SELECT make_timestamp(epoch_us(received_at))::DATE AS ingest_date, message_id, receipt_handle, received_at, body,
       NOT json_valid(body) AS parse_error,
       (coalesce(cardinality(attributes), 0) + coalesce(cardinality(message_attributes), 0))::INT AS attribute_count
FROM queue_messages
