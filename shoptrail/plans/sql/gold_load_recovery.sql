SELECT user_id, max(ended_at) AS last_seen_at, count(*)::INT AS total_sessions, sum(events)::BIGINT AS events,
       count(*) AS fact_sessions, coalesce(any_value(item_rows), 0) AS item_rows
FROM user_visits LEFT JOIN (SELECT user_id, count(*) AS item_rows FROM event_items GROUP BY ALL) USING (user_id)
GROUP BY user_id
