-- The channel and traffic of each source and medium as sent.
-- uses: run_starts
SELECT
    source, medium, channel,
    count(*) AS page_views,
    count(*) FILTER (place IN (SELECT place FROM run_starts)) AS touchpoints,
    count(DISTINCT user_pseudo_id) AS users
FROM tagged_views
GROUP BY source, medium, channel
