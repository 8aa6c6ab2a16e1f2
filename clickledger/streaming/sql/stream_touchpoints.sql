-- The live page views that open a session or change its channel.
-- uses: feed_events
SELECT event_id, event_timestamp, user_pseudo_id, ga_session_id, source, medium, campaign, channel
FROM feed_events
WHERE event_name = 'page_view' AND ga_session_id IS NOT NULL AND channel IS NOT NULL
QUALIFY channel IS DISTINCT FROM lag(channel) OVER (
    PARTITION BY user_pseudo_id, ga_session_id ORDER BY event_timestamp, event_id
)
