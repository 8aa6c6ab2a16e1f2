-- The page views that can become touchpoints, with their channel and their place in touch order.
-- uses: staged_events
SELECT
    *,
    CASE lower(medium)
        WHEN 'cpc' THEN 'paid_search'
        WHEN 'organic' THEN 'organic_search'
        WHEN 'referral' THEN 'referral'
        WHEN '(none)' THEN if(lower(source) = '(direct)', 'direct', 'other')
        ELSE 'other'
    END AS channel,
    row_number() OVER (
        ORDER BY event_timestamp, event_bundle_sequence_id NULLS FIRST, ga_session_id,
            source NULLS FIRST, medium NULLS FIRST, campaign NULLS FIRST, event_date
    ) AS place
FROM staged_events
WHERE event_name = 'page_view'
    AND ga_session_id IS NOT NULL
    AND coalesce(source, medium, campaign) IS NOT NULL
