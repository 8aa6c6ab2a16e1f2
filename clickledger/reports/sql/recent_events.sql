-- The 20 most recently ingested events.
-- uses: latest_streamed_events
SELECT * FROM latest_streamed_events ORDER BY ingested_at DESC, event_id LIMIT 20
