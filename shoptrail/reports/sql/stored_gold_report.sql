WITH facts AS (
    SELECT *, CASE WHEN session_id IS NOT NULL THEN [user_id, session_id] END AS visit,
           count(*) OVER same_visit = 1 AS bounced, bool_or(event_name = 'purchase') OVER same_visit AS bought
    FROM (SELECT * FROM old_fact_events QUALIFY row_key = min(row_key) OVER (PARTITION BY event_id))
    WINDOW same_visit AS (PARTITION BY user_id, session_id)
), shown AS (
    SELECT event_item_id, item_id, item_list_name, event_name, visit, bounced, bought
    FROM facts
    LEFT JOIN (SELECT * FROM old_fact_event_items QUALIFY row_key = min(row_key) OVER (PARTITION BY event_item_id))
        USING (event_id)
), subjects AS (
    SELECT 'list' AS kind, item_list_name AS key_value, * FROM shown WHERE item_list_name IS NOT NULL
    UNION ALL BY NAME SELECT 'product' AS kind, item_id AS key_value, * FROM shown WHERE item_id IS NOT NULL
    UNION ALL BY NAME SELECT 'all' AS kind, * FROM shown
    UNION ALL BY NAME SELECT 'all' AS kind
)
SELECT kind, key_value, count(event_item_id) AS interactions,
       count(event_item_id) FILTER (event_name = 'view_item_list') AS impressions,
       count(event_item_id) FILTER (event_name = 'view_item') AS views,
       count(event_item_id) FILTER (event_name = 'purchase') AS purchases,
       views / nullif(impressions, 0) AS ctr, count(DISTINCT visit) AS sessions,
       count(DISTINCT visit) FILTER (bounced) / nullif(sessions, 0) AS bounce_rate,
       count(DISTINCT visit) FILTER (bought) / nullif(sessions, 0) AS conversion_rate
FROM subjects
GROUP BY kind, key_value
