SELECT user_sk, user_id, count(DISTINCT session_number) AS all_sessions,
       count(DISTINCT session_number) FILTER (received_at > last_seen_at) AS sessions_since
FROM dim_users LEFT JOIN session_events USING (user_id)
WHERE is_current
GROUP BY ALL
