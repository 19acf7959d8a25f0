-- The non-empty objects of each unbroken items text, with their fields as a map.
WITH placed AS (
    SELECT *,
           count(*) FILTER (depth = 2 AND token IN ('{', '[')) OVER so_far AS object_number,
           count(*) FILTER (depth = 2 AND token LIKE ',%=') OVER so_far AS field_number,
           lead(token) OVER so_far AS next_token
    FROM text_tokens SEMI JOIN unbroken_texts USING (items_text)
    WHERE depth >= 2
    WINDOW so_far AS (PARTITION BY items_text ORDER BY place)
), written AS (
    SELECT items_text, object_number, field_number,
           string_agg(token, '' ORDER BY place) AS field,
           count(*) FILTER (depth = 4 AND token = '{' AND next_token <> '}') AS objects
    FROM (FROM placed QUALIFY arg_min(token, place) OVER (PARTITION BY items_text, object_number) = '{')
    WHERE NOT (depth = 2 AND token IN ('{', '}'))
    GROUP BY ALL
    HAVING trim(field) <> ''
), last_values AS (
    SELECT items_text, object_number,
           regexp_extract(field, '^,? *(\w+)=', 1) AS key,
           nullif(nullif(trim(regexp_replace(arg_max(field, field_number), '^[^=]*=', '')), 'null'), '(not set)')
               AS value,
           arg_max(objects, field_number) AS objects
    FROM written
    GROUP BY items_text, object_number, key
)
SELECT items_text,
       row_number() OVER (PARTITION BY items_text ORDER BY object_number)::INT AS ordinal,
       map_from_entries(list((key, value))) AS fields,
       coalesce(max(objects) FILTER (key = 'item_params'), 0)::INT AS param_count
FROM last_values
GROUP BY items_text, object_number
