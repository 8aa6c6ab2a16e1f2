-- The rows that loading the whole backlog as one batch appends.
SELECT * EXCLUDE (batch_at), (SELECT max(batch_at) FROM incoming_events) AS ingested_at
FROM incoming_events
ANTI JOIN streamed_events USING (event_id)
