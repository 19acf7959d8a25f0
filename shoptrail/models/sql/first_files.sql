-- The valid file with the smallest path of each message, and how many valid files the message has.
SELECT *, count(*) OVER (PARTITION BY message_id) AS copies
FROM decoded_files
WHERE is_valid
QUALIFY row_number() OVER (PARTITION BY message_id ORDER BY file_path) = 1
