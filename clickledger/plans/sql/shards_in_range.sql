-- The shards that a rebuild of 18 to 24 March 2024 reads.
SELECT * FROM export_events WHERE event_date BETWEEN '20240303' AND '20240324'
