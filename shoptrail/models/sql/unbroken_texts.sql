-- The items texts that are one list, in which the brackets of every depth pair up.
SELECT items_text
FROM (
    SELECT items_text, depth, string_agg(token, '' ORDER BY place) FILTER (token IN ('[', ']', '{', '}')) AS brackets
    FROM text_tokens
    GROUP BY ALL
)
GROUP BY items_text
HAVING bool_and(coalesce(depth = 1 AND brackets = '[]'
                         OR depth > 1 AND regexp_full_match(brackets, '(\[\]|\{\})+'), false))
