SELECT folder_date, count(*) AS files, count(document) AS readable, files - readable AS unreadable,
       count(*) FILTER (is_valid) AS valid_files, count(DISTINCT message_id) AS messages,
       sum(strlen(file_content))::BIGINT AS content_bytes
FROM decoded_files
GROUP BY folder_date
