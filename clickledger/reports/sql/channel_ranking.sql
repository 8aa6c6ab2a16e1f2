-- The summary mart ranked by last-click revenue.
-- uses: channel_summary
SELECT
    row_number() OVER (
        ORDER BY round(last_click_revenue, 6) DESC, channel, source, medium, campaign
    ) AS ranking,
    *
FROM channel_summary
ORDER BY ranking
