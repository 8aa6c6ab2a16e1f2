-- Last-click subtotals at every depth.
-- uses: purchase_attribution
SELECT
    (4 - bit_count(grouping(channel, source, medium, campaign)))::INT AS depth,
    channel, source, medium, campaign,
    count(*) AS purchases,
    count(DISTINCT user_pseudo_id) AS buyers,
    ifnull(sum(purchase_revenue), 0) AS revenue
FROM (
    SELECT user_pseudo_id, purchase_revenue, COLUMNS('last_click_(.*)') AS '\1'
    FROM purchase_attribution
)
GROUP BY ROLLUP (channel, source, medium, campaign)
