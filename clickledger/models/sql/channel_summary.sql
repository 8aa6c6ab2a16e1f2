-- The summary mart.
-- uses: click_credits
SELECT
    channel, source, medium, campaign,
    count(*) FILTER (is_first) AS first_click_purchases,
    ifnull(sum(purchase_revenue) FILTER (is_first), 0) AS first_click_revenue,
    count(*) FILTER (NOT is_first) AS last_click_purchases,
    ifnull(sum(purchase_revenue) FILTER (NOT is_first), 0) AS last_click_revenue
FROM click_credits
WHERE channel != 'unattributed'
GROUP BY ALL
