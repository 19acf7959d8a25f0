-- Omits: user_sk
SELECT user_id, arg_min(first_platform, started_at) AS first_platform, arg_max(last_platform, started_at)
           AS last_platform,
       min(started_at) AS first_seen_at, max(ended_at) AS last_seen_at, count(*)::INT AS total_sessions, true
           AS is_current
FROM user_visits
GROUP BY user_id
