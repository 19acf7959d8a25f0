SELECT make_timestamp(micros)::DATE::VARCHAR AS event_date, user_id, session_id, count(*) AS events,
       count(*) AS silver_event_rows, sum(item_count)::BIGINT AS silver_item_rows, sum(item_count)::BIGINT AS item_rows,
       len(list_distinct(flatten(list(item_ids)))) AS products, max(sessions_of_user) AS total_sessions
FROM (SELECT *, max(session_number) OVER (PARTITION BY user_id) AS sessions_of_user FROM queued_events)
GROUP BY ALL
