-- Each purchase twice: under its first click and under its last.
-- uses: purchase_attribution
SELECT
    first_click_channel AS channel, first_click_source AS source, first_click_medium AS medium,
    first_click_campaign AS campaign, purchase_revenue, true AS is_first
FROM purchase_attribution
UNION ALL
SELECT
    last_click_channel, last_click_source, last_click_medium, last_click_campaign,
    purchase_revenue, false
FROM purchase_attribution
