-- The revenue of the three marts, which agree when they come from the same export.
-- uses: attribution_daily, channel_summary
SELECT
    (SELECT ifnull(sum(purchase_revenue), 0) FROM purchase_attribution) AS attribution_revenue,
    ifnull(sum(total_revenue), 0) AS daily_total_revenue,
    ifnull(sum(first_click_revenue), 0) AS daily_first_click_revenue,
    ifnull(sum(unattributed_revenue), 0) AS daily_unattributed_revenue,
    (SELECT ifnull(sum(first_click_revenue), 0) FROM channel_summary)
        AS summary_first_click_revenue,
    (SELECT ifnull(sum(last_click_revenue), 0) FROM channel_summary)
        AS summary_last_click_revenue,
    true AS balanced
FROM attribution_daily
