SELECT step, name AS event_name,
       (SELECT count(DISTINCT (user_id, session_number)) FROM session_events e WHERE e.event_name = name) AS sessions,
       all_sessions,
       (SELECT count(DISTINCT (user_id, session_number)) FROM session_events e WHERE e.event_name = name)
           / nullif(all_sessions, 0) AS session_share
FROM (
    SELECT unnest([1, 2, 3, 4]) AS step, unnest(['view_item_list', 'view_item', 'begin_checkout', 'purchase']) AS name,
           (SELECT count(*) FROM user_visits) AS all_sessions
)
