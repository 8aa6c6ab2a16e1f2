-- The most recently ingested copy of each live event.
SELECT DISTINCT ON (event_id) *
FROM streamed_events
ORDER BY
    ingested_at DESC, event_timestamp DESC, user_pseudo_id DESC NULLS LAST,
    ga_session_id DESC NULLS LAST, event_name DESC NULLS LAST, source DESC NULLS LAST,
    medium DESC NULLS LAST, campaign DESC NULLS LAST, event_value DESC NULLS LAST
