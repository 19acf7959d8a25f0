-- One row per session.
SELECT user_id,
       session_id,
       min(event_timestamp) AS started_at,
       max(event_timestamp) AS ended_at,
       epoch_us(ended_at) - epoch_us(started_at) AS duration_micros,
       min(event_date) AS session_date,
       arg_min(platform, place) AS first_platform,
       arg_max(platform, place) AS last_platform,
       arg_min(event_name, place) AS entry_event,
       arg_max(event_name, place) AS exit_event,
       count(*) AS events,
       count(*) FILTER (event_name = 'purchase') AS orders,
       max(received_at) AS last_received_at
FROM session_events
GROUP BY user_id, session_id
