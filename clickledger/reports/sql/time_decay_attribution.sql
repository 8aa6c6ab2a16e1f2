-- Shares that halve with every week of age, per date and channel.
-- uses: journeys
SELECT
    purchase_date, channel,
    sum(share) AS credited_purchases,
    ifnull(sum(share * purchase_revenue), 0) AS credited_revenue
FROM (
    SELECT *, weight / sum(weight) OVER (PARTITION BY purchase) AS share
    FROM (SELECT *, pow(0.5, age / (168 * 3_600_000_000)) AS weight FROM journeys)
)
GROUP BY ALL
