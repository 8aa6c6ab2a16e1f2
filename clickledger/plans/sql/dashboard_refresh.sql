-- The dashboard's headline figures.
-- uses: purchase_attribution
SELECT
    count(*) AS total_purchases,
    count(first_click_timestamp) AS attributed_purchases,
    count(*) FILTER (first_click_channel != last_click_channel) AS channel_shift_purchases,
    total_purchases - attributed_purchases AS unattributed_purchases,
    ifnull(sum(purchase_revenue), 0) AS total_revenue,
    ifnull(sum(purchase_revenue) FILTER (first_click_timestamp IS NULL), 0) AS unattributed_revenue,
    100 * attributed_purchases / greatest(total_purchases, 1) AS attribution_rate,
    100 * channel_shift_purchases / greatest(attributed_purchases, 1) AS channel_shift_rate,
    100 * unattributed_purchases / greatest(total_purchases, 1) AS unattributed_rate
FROM purchase_attribution
