WITH settings AS (
    SELECT unnest([5, 15, 30, 60, 720]) AS gap_minutes
), paused AS (
    SELECT *, epoch_us(utc_time) - lag(epoch_us(utc_time)) OVER (PARTITION BY user_id ORDER BY utc_time) AS pause
    FROM dated_events
), numbered AS (
    SELECT *, count(*) FILTER (pause > gap_minutes * 60e6) OVER (PARTITION BY gap_minutes, user_id ORDER BY utc_time)
               AS breaks
    FROM (SELECT *, unnest((SELECT list(gap_minutes) FROM settings)) AS gap_minutes FROM paused)
), found AS (
    SELECT gap_minutes, count(*) AS events, bool_or(event_name = 'purchase') AS bought,
           (epoch_us(max(utc_time)) - epoch_us(min(utc_time))) / 1e6 AS seconds
    FROM numbered
    GROUP BY gap_minutes, user_id, breaks
)
SELECT gap_minutes, count(events) AS sessions, count(*) FILTER (events = 1) AS bounces,
       count(*) FILTER (bought) AS purchasing_sessions, avg(seconds) AS mean_seconds
FROM settings LEFT JOIN found USING (gap_minutes)
GROUP BY ALL
