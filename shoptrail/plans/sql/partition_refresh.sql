SELECT event_date, count(*) FILTER (received_at < TIMESTAMPTZ '2024-02-12 00:00:00+00') AS rows_before,
       count(*) AS rows_after, rows_after > rows_before AS rewritten
FROM dated_events
GROUP BY event_date
