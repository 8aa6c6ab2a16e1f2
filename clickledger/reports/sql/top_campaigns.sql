-- The 25 campaigns with the most last-click revenue.
-- uses: click_credits
SELECT
    source, medium, campaign,
    count(*) FILTER (is_first) AS first_click_purchases,
    ifnull(sum(purchase_revenue) FILTER (is_first), 0) AS first_click_revenue,
    count(*) FILTER (NOT is_first) AS last_click_purchases,
    ifnull(sum(purchase_revenue) FILTER (NOT is_first), 0) AS last_click_revenue
FROM click_credits
GROUP BY source, medium, campaign
ORDER BY
    round(last_click_revenue, 6) DESC, round(first_click_revenue, 6) DESC, source, medium, campaign
LIMIT 25
