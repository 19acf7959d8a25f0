-- Silver events with their UTC time and date.
SELECT *,
       make_timestamp(epoch_us(event_timestamp)) AS utc_time,
       utc_time::DATE AS event_date
FROM silver_events
