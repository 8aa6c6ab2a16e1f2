-- Purchases and revenue per date and channel before and after the late delivery.
-- uses: purchase_attribution, incremental_attribution_merge
SELECT
    purchase_date,
    last_click_channel AS channel,
    count(*) FILTER (is_before) AS purchases_before,
    count(*) FILTER (NOT is_before) AS purchases_after,
    purchases_after - purchases_before AS purchases_change,
    ifnull(sum(purchase_revenue) FILTER (is_before), 0) AS revenue_before,
    ifnull(sum(purchase_revenue) FILTER (NOT is_before), 0) AS revenue_after
FROM (
    SELECT *, true AS is_before FROM purchase_attribution
    UNION ALL
    SELECT *, false FROM incremental_attribution_merge
)
GROUP BY purchase_date, channel
