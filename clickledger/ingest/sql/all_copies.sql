-- The log together with every incoming row.
SELECT * FROM streamed_events UNION ALL SELECT * FROM incoming_events
