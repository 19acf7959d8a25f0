SELECT file_path, folder_date, message_id, row_number() OVER (ORDER BY file_path) AS file_number
FROM decoded_files
WHERE folder_date IS NULL OR folder_date BETWEEN DATE '2024-02-28' AND DATE '2024-03-01'
