SELECT user_id, started_at, ended_at, events, orders FROM user_visits
