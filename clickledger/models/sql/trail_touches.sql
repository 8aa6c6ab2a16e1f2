-- Known users' touchpoints with the time of the user's next purchase, which names their trail.
-- uses: purchase_events, run_starts
SELECT
    *,
    (
        SELECT min(p.event_timestamp)
        FROM purchase_events AS p
        WHERE p.user_pseudo_id = t.user_pseudo_id AND p.event_timestamp > t.event_timestamp
    ) AS converted_at
FROM run_starts AS t
WHERE user_pseudo_id IS NOT NULL
