-- Each event's latest copy, with its number of copies and first load time.
-- uses: latest_streamed_events
SELECT *
FROM latest_streamed_events
JOIN (
    SELECT event_id, count(*) AS copies, min(ingested_at) AS first_ingested_at
    FROM streamed_events
    GROUP BY ALL
) USING (event_id)
