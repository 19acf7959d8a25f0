SELECT window_start, count(*) AS deliveries, count(*) FILTER (NOT is_valid) AS invalid,
       invalid / deliveries AS invalid_share,
       count(*) FILTER (regexp_full_match(receives, '\d+') AND TRY_CAST(receives AS DOUBLE) > 1) AS redelivered,
       max(strlen(body)) AS largest_body
FROM (
    SELECT *, attributes['ApproximateReceiveCount'] AS receives,
           make_timestamp((epoch_us(received_at) // 900000000 - unnest([0, 1, 2, 3])) * 900000000) AS window_start
    FROM decoded_deliveries
)
GROUP BY window_start
