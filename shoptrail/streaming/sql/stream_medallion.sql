SELECT user_id, session_id, make_timestamp(min(micros)) AS started_at, make_timestamp(max(micros)) AS ended_at,
       count(*) AS events, sum(item_count)::BIGINT AS item_rows
FROM queued_events
GROUP BY ALL
