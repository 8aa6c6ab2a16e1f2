-- The incoming rows whose id is neither stored nor in an earlier batch.
SELECT * RENAME (batch_at AS ingested_at)
FROM incoming_events AS e
WHERE event_id NOT IN (SELECT event_id FROM streamed_events)
    AND NOT EXISTS (FROM incoming_events WHERE event_id = e.event_id AND batch_at < e.batch_at)
