WITH received AS (
    SELECT date_trunc('hour', make_timestamp(epoch_us(received_at))) AS batch_start, count(*) AS messages_received,
           count(*) FILTER (NOT is_valid) AS invalid
    FROM decoded_deliveries
    GROUP BY ALL
), added AS (
    SELECT date_trunc('hour', make_timestamp(epoch_us(received_at))) AS batch_start, count(*) AS events,
           sum(item_count)::BIGINT AS items
    FROM queued_events ANTI JOIN silver_events USING (message_id)
    GROUP BY ALL
)
SELECT batch_start, row_number() OVER so_far::INT AS batch_number, messages_received, invalid,
       messages_received - invalid - coalesce(events, 0) AS duplicates, coalesce(events, 0) AS events_added,
       coalesce(items, 0) AS items_added, sum(messages_received) OVER so_far::BIGINT AS total_received,
       sum(events_added) OVER so_far::BIGINT AS total_events
FROM received LEFT JOIN added USING (batch_start)
WINDOW so_far AS (ORDER BY batch_start)
