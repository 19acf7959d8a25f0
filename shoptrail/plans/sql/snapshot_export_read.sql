SELECT *, received_at < TIMESTAMPTZ '2024-02-12 00:00:00+00' AS in_previous FROM silver_events
