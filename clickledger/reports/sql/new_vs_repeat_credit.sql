-- Both models' credit per channel for first and later purchases.
-- uses: credited_purchases
SELECT
    CASE
        WHEN user_pseudo_id IS NULL THEN 'unknown'
        WHEN user_purchase_number = 1 THEN 'new'
        ELSE 'repeat'
    END AS buyer_type,
    ifnull(click.channel, 'unattributed') AS channel,
    count(*) FILTER (is_first) AS first_click_purchases,
    ifnull(sum(purchase_revenue) FILTER (is_first), 0) AS first_click_revenue,
    count(*) FILTER (NOT is_first) AS last_click_purchases,
    ifnull(sum(purchase_revenue) FILTER (NOT is_first), 0) AS last_click_revenue
FROM (
    SELECT *, unnest([opener, winner]) AS click, unnest([true, false]) AS is_first
    FROM credited_purchases
)
GROUP BY ALL
