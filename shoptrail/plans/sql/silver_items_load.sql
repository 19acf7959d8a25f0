-- Omits: item_record_id, event_id
WITH sent AS (
    SELECT message_id, generate_subscripts(document -> '$.body.items[*]', 1)::INT AS ordinal,
           unnest(document -> '$.body.items[*]') AS item
    FROM first_files ANTI JOIN event_items USING (message_id)
), params AS (
    SELECT message_id, ordinal, param ->> 'key' AS key, param ->> '$.value.int_value' AS int_value,
           coalesce(param ->> '$.value.string_value', int_value, param ->> '$.value.float_value',
                    param ->> '$.value.double_value') AS value
    FROM (SELECT message_id, ordinal, unnest(item -> '$.item_params[*]') AS param FROM sent)
), pivoted AS (
    SELECT message_id, ordinal,
           max(TRY_CAST(int_value AS INT)) FILTER (key = 'in_stock') AS in_stock,
           max(value) FILTER (key = 'discounts') AS discounts,
           TRY_CAST(max(value) FILTER (key IN ('discountt', 'discount', 'discount_amount')) AS DECIMAL(12, 4))
               AS discount_amount,
           TRY_CAST(max(value) FILTER (key = 'totalPrice') AS DECIMAL(12, 4)) AS total_price,
           TRY_CAST(round_even(TRY_CAST(max(value) FILTER (key = 'number_of_installments') AS DOUBLE), 0) AS INT)
               AS number_of_installments,
           max(value) FILTER (key = 'installment_price') AS installment_price
    FROM params
    GROUP BY ALL
), typed AS (
    SELECT message_id, ordinal, unnest(from_json(item, '{
        "item_id": "VARCHAR", "item_name": "VARCHAR", "item_brand": "VARCHAR", "item_variant": "VARCHAR",
        "item_category": "VARCHAR", "item_category2": "VARCHAR", "item_category3": "VARCHAR",
        "item_category4": "VARCHAR", "item_category5": "VARCHAR", "price_in_usd": "VARCHAR", "price": "VARCHAR",
        "quantity": "DOUBLE", "item_revenue_in_usd": "VARCHAR", "item_revenue": "VARCHAR",
        "item_refund_in_usd": "VARCHAR", "item_refund": "VARCHAR", "coupon": "VARCHAR", "affiliation": "VARCHAR",
        "location_id": "VARCHAR", "item_list_id": "VARCHAR", "item_list_name": "VARCHAR", "item_list_index": "DOUBLE",
        "promotion_id": "VARCHAR", "promotion_name": "VARCHAR", "creative_name": "VARCHAR", "creative_slot": "VARCHAR"
    }'))
    FROM sent
)
SELECT * REPLACE (
    TRY_CAST(price_in_usd AS DECIMAL(12, 4)) AS price_in_usd,
    TRY_CAST(price AS DECIMAL(12, 4)) AS price,
    coalesce(TRY_CAST(round_even(quantity, 0) AS INT), 1) AS quantity,
    TRY_CAST(item_revenue_in_usd AS DECIMAL(12, 4)) AS item_revenue_in_usd,
    TRY_CAST(item_revenue AS DECIMAL(12, 4)) AS item_revenue,
    TRY_CAST(item_refund_in_usd AS DECIMAL(12, 4)) AS item_refund_in_usd,
    TRY_CAST(item_refund AS DECIMAL(12, 4)) AS item_refund,
    coalesce(TRY_CAST(round_even(item_list_index, 0) AS INT), ordinal) AS item_list_index
)
FROM typed LEFT JOIN pivoted USING (message_id, ordinal)
