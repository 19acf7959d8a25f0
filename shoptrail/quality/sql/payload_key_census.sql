WITH appearances AS (
    SELECT 'body' AS level, unnest(json_keys(document, '$.body')) AS key_name, file_path FROM decoded_files
    UNION ALL
    SELECT 'item', unnest(flatten(json_keys(document, '$.body.items[*]'))), file_path FROM decoded_files
    UNION ALL
    SELECT 'param', unnest(document ->> '$.body.items[*].item_params[*].key'), file_path FROM decoded_files
)
SELECT level, key_name, count(*) AS occurrences, count(DISTINCT file_path) AS files, min(file_path) AS first_file
FROM appearances
WHERE key_name IS NOT NULL
GROUP BY ALL
