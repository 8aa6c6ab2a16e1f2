-- Sessions without tagged events, by whether an acquisition source is known.
-- uses: staged_events
WITH sessions AS (
    SELECT DISTINCT user_pseudo_id, ga_session_id FROM staged_events WHERE ga_session_id IS NOT NULL
),
untagged AS (
    FROM sessions
    EXCEPT
    SELECT user_pseudo_id, ga_session_id
    FROM staged_events
    WHERE coalesce(source, medium, campaign) IS NOT NULL
),
sourceless AS (
    FROM untagged
    EXCEPT
    SELECT user_pseudo_id, [p.value FOR p IN event_params IF p.key = 'ga_session_id'][1].int_value
    FROM export_events
    WHERE coalesce(traffic_source.source, traffic_source.medium, traffic_source.name) IS NOT NULL
)
SELECT
    (SELECT count(*) FROM sessions) AS sessions,
    (SELECT count(*) FROM untagged) AS sessions_without_event_attribution,
    (SELECT count(*) FROM (FROM untagged EXCEPT FROM sourceless))
        AS sessions_with_user_source_fallback,
    (SELECT count(*) FROM sourceless) AS sessions_without_any_source
