WITH impressions AS (
    SELECT shown.item_list_name, shown.item_list_index,
           EXISTS (
               FROM session_events later JOIN silver_items opened USING (event_id)
               WHERE later.event_id = listing.next_event_id AND later.event_name = 'view_item'
                 AND epoch_us(later.event_timestamp) - epoch_us(listing.event_timestamp) <= 1800000000
                 AND opened.item_id = shown.item_id
           )::INT AS clicked
    FROM session_events listing JOIN silver_items shown USING (event_id)
    WHERE listing.event_name = 'view_item_list' AND shown.item_id IS NOT NULL AND shown.item_list_name IS NOT NULL
)
SELECT item_list_name, count(*) AS impressions, sum(clicked)::BIGINT AS clicks, fsum(rate) AS expected_clicks,
       clicks / nullif(expected_clicks, 0) AS lift,
       pow(greatest(sqrt(clicks) - 0.98, 0), 2) / nullif(expected_clicks, 0) AS lift_low,
       pow(sqrt(clicks + 1) + 0.98, 2) / nullif(expected_clicks, 0) AS lift_high
FROM (SELECT *, avg(clicked) OVER (PARTITION BY item_list_index) AS rate FROM impressions)
GROUP BY item_list_name
