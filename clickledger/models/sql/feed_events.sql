-- The deduplicated live events, with a channel on those that carry any traffic value.
-- uses: latest_streamed_events
SELECT
    *,
    if(
        coalesce(source, medium, campaign) IS NULL,
        NULL,
        CASE lower(medium)
            WHEN 'cpc' THEN 'paid_search'
            WHEN 'organic' THEN 'organic_search'
            WHEN 'referral' THEN 'referral'
            WHEN '(none)' THEN if(lower(source) = '(direct)', 'direct', 'other')
            ELSE 'other'
        END
    ) AS channel
FROM latest_streamed_events
