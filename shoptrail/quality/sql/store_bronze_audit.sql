SELECT origin, arrival_date, count(*) AS records, count(*) FILTER (is_object) AS readable,
       records - readable AS unreadable, count(*) FILTER (is_valid) AS valid,
       count(DISTINCT message_id) FILTER (is_object) AS messages,
       count(*) FILTER (coalesce(arrival_date BETWEEN '2024-03-02' AND '2024-03-05', true)) AS selected
FROM (
    SELECT 'delivery' AS origin, received_at::DATE AS arrival_date, is_object, is_valid, message_id
    FROM decoded_deliveries
    UNION ALL
    SELECT 'file', folder_date, document IS NOT NULL, is_valid, message_id FROM decoded_files
)
GROUP BY origin, arrival_date
