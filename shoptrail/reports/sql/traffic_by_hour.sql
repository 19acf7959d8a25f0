SELECT weekday, event_hour, count(*) AS events, count(*) FILTER (event_name = 'purchase') AS orders,
       count(DISTINCT user_id) AS users
FROM (SELECT *, isodow(utc_time)::INT AS weekday, hour(utc_time)::INT AS event_hour FROM dated_events)
GROUP BY CUBE (weekday, event_hour)
