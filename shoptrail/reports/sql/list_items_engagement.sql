-- Omits: processed_at_fact_events
SELECT * FROM engagement_rows
