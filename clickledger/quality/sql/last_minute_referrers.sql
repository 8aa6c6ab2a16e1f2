-- Referrers' last clicks, and those that another channel would win without the last two minutes'
-- referrals.
-- uses: credited_purchases
WITH runners_up AS (
    SELECT purchase, channel AS displaced
    FROM journeys
    WHERE NOT (channel = 'referral' AND age <= 120_000_000)
    QUALIFY row_number() OVER (PARTITION BY purchase ORDER BY channel = 'direct', place DESC) = 1
)
SELECT
    ifnull(winner.source, '(unattributed)') AS source,
    count(*) AS purchases,
    ifnull(sum(purchase_revenue), 0) AS revenue,
    count(*) FILTER (displaced != 'referral') AS last_minute_purchases,
    ifnull(sum(purchase_revenue) FILTER (displaced != 'referral'), 0) AS last_minute_revenue,
    last_minute_purchases / purchases AS last_minute_share
FROM credited_purchases
LEFT JOIN runners_up ON purchase = (user_pseudo_id, user_purchase_number)
WHERE winner.channel = 'referral'
GROUP BY 1
