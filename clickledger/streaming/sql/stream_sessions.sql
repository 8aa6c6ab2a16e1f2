-- One row per live session, counting every copy of its events.
SELECT
    user_pseudo_id, ga_session_id,
    min(event_timestamp) AS started_at,
    max(event_timestamp) AS ended_at,
    count(DISTINCT event_id) AS events,
    count(*) FILTER (event_name = 'purchase') > 0 AS purchased,
    count(*) FILTER (event_name = 'add_to_cart' AND later_purchases = 0) > 0 AS cart_open
FROM (
    SELECT
        *,
        count(*) FILTER (event_name = 'purchase') OVER (
            PARTITION BY user_pseudo_id, ga_session_id ORDER BY event_timestamp DESC
        ) AS later_purchases
    FROM streamed_events
    WHERE ga_session_id IS NOT NULL
)
GROUP BY ALL
