-- Attributed purchases per pair of first-click and last-click channel.
-- uses: purchase_attribution
SELECT
    first_click_channel, last_click_channel,
    count(*) AS purchases, ifnull(sum(purchase_revenue), 0) AS revenue,
    purchases / sum(purchases) OVER (PARTITION BY first_click_channel) AS share_of_first
FROM purchase_attribution
WHERE first_click_channel != 'unattributed'
GROUP BY first_click_channel, last_click_channel
