-- Sessions whose acquisition values vary.
-- uses: staged_events
SELECT
    count(*) AS total_sessions,
    count(*) FILTER (source OR medium OR campaign) AS sessions_with_multiple_traffic_values,
    count(*) FILTER (source) AS sessions_multiple_sources,
    count(*) FILTER (medium) AS sessions_multiple_mediums,
    count(*) FILTER (campaign) AS sessions_multiple_campaigns
FROM (
    SELECT count(DISTINCT COLUMNS('traffic_(.*)')) > 1 AS '\1'
    FROM staged_events
    WHERE ga_session_id IS NOT NULL
    GROUP BY user_pseudo_id, ga_session_id
)
