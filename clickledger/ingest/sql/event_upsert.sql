-- The latest copy of every stored or incoming event.
-- uses: all_copies as streamed_events, latest_streamed_events
SELECT * FROM latest_streamed_events
