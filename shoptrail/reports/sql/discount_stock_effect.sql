SELECT item_category, has_discount, is_available AS in_stock, sum(is_impression)::BIGINT AS impressions,
       sum(is_view)::BIGINT AS views, sum(is_checkout)::BIGINT AS checkouts, sum(is_purchase)::BIGINT AS purchases,
       views / nullif(impressions, 0) AS ctr, purchases / nullif(views, 0) AS conversion
FROM event_items
GROUP BY item_category, has_discount, is_available
