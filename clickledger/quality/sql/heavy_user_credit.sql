-- Last-click credit per channel, and the heavy users' part of it.
-- uses: purchase_attribution, heavy_users
SELECT
    last_click_channel AS channel,
    count(*) AS purchases,
    ifnull(sum(purchase_revenue), 0) AS revenue,
    count(*) FILTER (is_heavy) AS heavy_user_purchases,
    ifnull(sum(purchase_revenue) FILTER (is_heavy), 0) AS heavy_user_revenue,
    heavy_user_purchases / purchases AS heavy_user_share
FROM (
    SELECT *, user_pseudo_id IN (SELECT user_pseudo_id FROM heavy_users) AS is_heavy
    FROM purchase_attribution
)
GROUP BY channel
