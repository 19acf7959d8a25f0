-- Landed files with their folder date, their content as JSON if it is an object, and their validity.
SELECT *,
       try_strptime(regexp_extract(file_path, '^(\d{4}/\d\d/\d\d)/', 1), '%Y/%m/%d')::DATE AS folder_date,
       CASE WHEN json_valid(file_content) THEN
            CASE WHEN json_type(file_content) = 'OBJECT' THEN file_content::JSON END
       END AS document,
       document ->> '$.message_id' AS message_id,
       CASE WHEN regexp_full_match(document ->> '$.body.event_timestamp', '\d{1,17}')
            THEN (document ->> '$.body.event_timestamp')::BIGINT END AS micros,
       document ->> '$.body.user_id' AS user_id,
       document ->> '$.body.event_name' AS event_name,
       document ->> '$.body.platform' AS platform,
       (message_id || micros || user_id || event_name || platform) IS NOT NULL AS is_valid
FROM bronze_files
