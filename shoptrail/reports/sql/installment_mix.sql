SELECT number_of_installments, count(*) AS purchases, purchases / sum(purchases) OVER () AS purchase_share,
       sum(earned) AS revenue, coalesce(sum(total_price - earned) FILTER (price IS NOT NULL), 0) AS surcharge,
       avg(TRY_CAST(installment_price AS DOUBLE)) FILTER (is_readable) AS mean_installment,
       count(*) FILTER (NOT is_readable) AS unreadable
FROM (SELECT *, regexp_full_match(installment_price, '\d+(\.\d+)?') AS is_readable FROM event_items)
WHERE is_purchase = 1
GROUP BY number_of_installments
