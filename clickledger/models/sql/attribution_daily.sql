-- The daily mart.
-- uses: purchase_attribution
SELECT
    purchase_date,
    count(*) AS total_purchases,
    ifnull(sum(purchase_revenue), 0) AS total_revenue,
    count(first_click_timestamp) AS first_click_purchases,
    ifnull(sum(purchase_revenue) FILTER (first_click_timestamp NOT NULL), 0) AS first_click_revenue,
    count(last_click_timestamp) AS last_click_purchases,
    ifnull(sum(purchase_revenue) FILTER (last_click_timestamp NOT NULL), 0) AS last_click_revenue,
    count(*) FILTER (first_click_channel != last_click_channel) AS channel_shift_purchases,
    count(*) FILTER (first_click_timestamp IS NULL) AS unattributed_purchases,
    ifnull(sum(purchase_revenue) FILTER (first_click_timestamp IS NULL), 0) AS unattributed_revenue
FROM purchase_attribution
GROUP BY ALL
