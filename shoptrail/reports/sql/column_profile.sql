-- Omits: data_type
WITH counts AS (
    SELECT count(COLUMNS(*)), count(*) AS processed_at_fact_events FROM engagement_rows
), named AS (
    SELECT to_json(counts) AS filled, processed_at_fact_events AS total_rows FROM counts
)
SELECT column_name, column_number, total_rows, (filled ->> column_name)::BIGINT AS non_null_rows,
       total_rows - non_null_rows AS null_rows
FROM (
    SELECT *, unnest(json_keys(filled)) AS column_name, generate_subscripts(json_keys(filled), 1)::INT AS column_number
    FROM named
)
