SELECT as_of, item_id, sum(is_impression)::BIGINT AS impressions, sum(is_view)::BIGINT AS views,
       sum(is_checkout)::BIGINT AS checkouts, sum(is_purchase)::BIGINT AS purchases,
       purchases / nullif(views, 0) AS conversion, sum(earned) AS revenue
FROM (SELECT *, (SELECT make_timestamp(epoch_us(max(received_at)))::DATE FROM silver_events) AS as_of FROM event_items)
WHERE item_id IS NOT NULL AND event_date BETWEEN as_of - 6 AND as_of
GROUP BY as_of, item_id
