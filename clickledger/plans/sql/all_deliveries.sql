-- The export together with its late delivery.
SELECT * FROM export_events UNION ALL SELECT * FROM export_late
