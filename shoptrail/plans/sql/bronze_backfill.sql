WITH arrived AS (
    SELECT *, make_timestamp(epoch_us(received_at))::DATE AS ingest_date FROM decoded_deliveries
)
SELECT message_id, make_timestamp(micros) AS event_timestamp, user_id, event_name, platform,
       ingest_date > (SELECT max(ingest_date) - 3 FROM arrived) AS in_first_backfill
FROM arrived
WHERE is_valid
QUALIFY row_number() OVER (
    PARTITION BY message_id ORDER BY ingest_date <= (SELECT max(ingest_date) - 3 FROM arrived), received_at, body
) = 1
