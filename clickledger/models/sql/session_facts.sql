-- One row per session.
-- uses: run_starts
SELECT
    user_pseudo_id, ga_session_id,
    min(event_timestamp) AS started_at,
    max(event_timestamp) AS ended_at,
    count(*) AS events,
    count(*) FILTER (event_name = 'page_view') AS page_views,
    count(*) FILTER (event_name = 'purchase') AS purchases,
    ifnull(sum(purchase_revenue) FILTER (event_name = 'purchase'), 0) AS revenue,
    (
        SELECT ifnull(arg_min(channel, place), 'unattributed')
        FROM run_starts AS t
        WHERE t.user_pseudo_id IS NOT DISTINCT FROM e.user_pseudo_id
            AND t.ga_session_id = e.ga_session_id
    ) AS entry_channel
FROM staged_events AS e
WHERE ga_session_id IS NOT NULL
GROUP BY user_pseudo_id, ga_session_id
