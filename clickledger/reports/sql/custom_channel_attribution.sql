-- Both models' credit per channel under the shop's own rules.
-- uses: views_under_shop_rules as tagged_views, click_credits
SELECT
    channel,
    count(*) FILTER (is_first) AS first_click_purchases,
    ifnull(sum(purchase_revenue) FILTER (is_first), 0) AS first_click_revenue,
    count(*) FILTER (NOT is_first) AS last_click_purchases,
    ifnull(sum(purchase_revenue) FILTER (NOT is_first), 0) AS last_click_revenue
FROM click_credits
GROUP BY ALL
