SELECT promotion_id, creative_name, creative_slot, sum(is_impression)::BIGINT AS impressions, sum(is_view)::BIGINT
           AS views,
       sum(is_checkout)::BIGINT AS checkouts, sum(is_purchase)::BIGINT AS purchases, count(DISTINCT user_id) AS users,
       count(coupon) FILTER (is_purchase = 1) AS coupon_purchases, views / nullif(impressions, 0) AS ctr,
       sum(earned) AS revenue
FROM event_items
WHERE promotion_id IS NOT NULL
GROUP BY promotion_id, creative_name, creative_slot
