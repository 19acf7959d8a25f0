-- Omits: user_sk
WITH seen AS (
    SELECT user_id, arg_min(first_platform, started_at) AS first_platform,
           arg_max(last_platform, started_at) AS last_platform, min(started_at) AS first_seen_at,
           max(ended_at) AS last_seen_at, count(*)::INT AS total_sessions
    FROM user_visits
    GROUP BY ALL
)
SELECT user_sk AS stored_sk, stored.user_id, stored.first_platform,
       coalesce(seen.last_platform, stored.last_platform) AS last_platform, stored.first_seen_at,
       greatest(stored.last_seen_at, seen.last_seen_at) AS last_seen_at,
       CASE WHEN seen.user_id IS NULL THEN stored.total_sessions
            ELSE coalesce(stored.total_sessions, 0) + (
                SELECT count(*)::INT FROM user_visits v
                WHERE v.user_id = stored.user_id AND coalesce(v.started_at > stored.last_seen_at, true))
       END AS total_sessions,
       is_current
FROM dim_users stored LEFT JOIN seen ON stored.user_id = seen.user_id AND is_current
UNION ALL
SELECT NULL, *, true FROM seen ANTI JOIN (FROM dim_users WHERE is_current) USING (user_id)
