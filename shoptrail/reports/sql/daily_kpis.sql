SELECT e.event_date, e.platform, count(DISTINCT event_id) AS events,
       count(DISTINCT event_id) FILTER (e.event_name = 'purchase') AS orders, count(DISTINCT e.user_id) AS users,
       count(DISTINCT (e.user_id, session_number)) AS sessions, count(*) FILTER (is_impression = 1) AS impressions,
       count(*) FILTER (is_view = 1) AS views, views / nullif(impressions, 0) AS ctr, coalesce(sum(earned), 0)
           AS revenue,
       revenue::DOUBLE / nullif(orders, 0) AS order_value
FROM session_events e LEFT JOIN event_items USING (event_id)
GROUP BY GROUPING SETS ((e.event_date, e.platform), (e.event_date))
