-- Each distinct items text as brackets, field starts and the rest, with the depth at which each token stands.
SELECT *,
       sum((token IN ('[', '{'))::INT - (token IN (']', '}'))::INT) OVER (PARTITION BY items_text ORDER BY place)
           + (token IN (']', '}'))::INT AS depth
FROM (
    SELECT items_text, unnest(tokens) AS token, generate_subscripts(tokens, 1) AS place
    FROM (
        SELECT DISTINCT items_text, regexp_extract_all(trim(items_text), '[\[\]{}]|, *\w+=|,|[^\[\]{},]+') AS tokens
        FROM decoded_deliveries
    )
)
