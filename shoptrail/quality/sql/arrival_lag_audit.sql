SELECT received_date, events, wrong_unit, ahead, late, over_a_day, lags[(len(lags) + 1) // 2] AS median_lag,
       lags[(95 * len(lags) + 99) // 100] AS p95_lag, lags[-1] AS max_lag
FROM (
    SELECT make_timestamp(epoch_us(received_at))::DATE AS received_date, count(*) AS events,
           count(*) - count(lag) AS wrong_unit, count(*) FILTER (lag < 0) AS ahead,
           count(*) FILTER (lag > 1800000000) AS late, count(*) FILTER (lag > 86400000000) AS over_a_day,
           list(lag ORDER BY lag) FILTER (lag IS NOT NULL) AS lags
    FROM (
        SELECT *, CASE WHEN event_timestamp_micros >= 100000000000000
                       THEN epoch_us(received_at) - epoch_us(event_timestamp) END AS lag
        FROM silver_events
    )
    GROUP BY ALL
)
