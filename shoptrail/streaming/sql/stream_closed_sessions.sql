WITH lagged AS (
    SELECT *, epoch_us(received_at) - epoch_us(event_timestamp) AS delay FROM dated_events
), accepted AS (
    SELECT *, coalesce(utc_time > lag(utc_time) OVER by_user + INTERVAL 30 MINUTE, true)::INT AS opens
    FROM lagged
    WHERE delay BETWEEN -300000000 AND 7200000000
    WINDOW by_user AS (PARTITION BY user_id ORDER BY utc_time)
), visits AS (
    SELECT user_id, min(utc_time) AS started_at, max(utc_time) AS ended_at, count(*) AS events,
           count(*) FILTER (event_name = 'purchase') AS orders, ended_at + INTERVAL 30 MINUTE AS timed_out_at
    FROM (SELECT *, sum(opens) OVER (PARTITION BY user_id ORDER BY utc_time) AS session_number FROM accepted)
    GROUP BY user_id, session_number
), watermark AS (
    SELECT date_trunc('millisecond', max(utc_time)) - INTERVAL '2:05:01' FROM accepted
)
SELECT *, 'closed' AS state FROM visits WHERE timed_out_at <= (FROM watermark)
UNION ALL
SELECT * REPLACE (NULL AS timed_out_at), 'unreported' FROM visits WHERE timed_out_at > (FROM watermark)
UNION ALL
SELECT user_id, utc_time, utc_time, 1, (event_name = 'purchase')::INT, NULL, if(delay > 0, 'too_late', 'clock_ahead')
FROM lagged ANTI JOIN accepted USING (event_id)
