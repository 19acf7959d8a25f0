WITH landed AS (
    SELECT message_id, micros, user_id FROM first_files
    UNION ALL
    SELECT message_id, micros, user_id FROM queued_events ANTI JOIN first_files USING (message_id)
), loaded AS (
    SELECT event_date, user_id, false AS is_added FROM dated_events
    UNION ALL
    SELECT make_timestamp(micros)::DATE, user_id, true FROM landed ANTI JOIN silver_events USING (message_id)
)
SELECT event_date, count(*) FILTER (NOT is_added) AS events_before, count(*) FILTER (is_added) AS events_added,
       count(*) AS events_after, count(DISTINCT user_id) AS users_after
FROM loaded
GROUP BY ALL
