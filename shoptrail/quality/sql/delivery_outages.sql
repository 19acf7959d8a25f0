WITH days AS (
    SELECT event_date, count(*) AS events, count(*) FILTER (is_late) AS late,
           max(received_at) FILTER (is_late) AS caught_up_at
    FROM (
        SELECT *, epoch_us(received_at) - epoch_us(event_timestamp) > 1800000000 AS is_late FROM dated_events
        WHERE event_timestamp_micros >= 100000000000000
    )
    GROUP BY event_date
), unusual AS (
    SELECT *, event_date - row_number() OVER (ORDER BY event_date)::INT AS outage
    FROM (SELECT *, events * (sum(late) OVER () / sum(events) OVER ()) AS expected FROM days)
    WHERE late >= 2 * expected AND sqrt(late) - sqrt(expected) >= 1.5
      AND epoch_us(event_date::TIMESTAMP) >= (SELECT epoch_us(min(received_at)) FROM silver_events)
)
SELECT min(event_date)::TIMESTAMP AS started_at, (max(event_date) + 1)::TIMESTAMP AS ended_at,
       sum(events)::BIGINT AS events, sum(late)::BIGINT AS late, sum(expected) AS expected_late,
       max(caught_up_at) AS caught_up_at
FROM unusual
GROUP BY outage
