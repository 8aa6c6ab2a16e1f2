-- The log after all waiting batches are loaded.
-- uses: admitted_events
SELECT * FROM streamed_events UNION ALL SELECT * FROM admitted_events
