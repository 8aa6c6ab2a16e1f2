-- Purchases that each channel closed or only took part in.
-- uses: credited_purchases
SELECT
    channel,
    count(*) FILTER (channel = closing) AS last_click_purchases,
    ifnull(sum(purchase_revenue) FILTER (channel = closing), 0) AS last_click_revenue,
    count(*) FILTER (channel != closing) AS assisted_purchases,
    ifnull(sum(purchase_revenue) FILTER (channel != closing), 0) AS assisted_revenue,
    assisted_purchases / nullif(last_click_purchases, 0) AS assist_ratio
FROM (
    SELECT unnest(list_distinct(channels)) AS channel, winner.channel AS closing, purchase_revenue
    FROM credited_purchases
)
GROUP BY channel
