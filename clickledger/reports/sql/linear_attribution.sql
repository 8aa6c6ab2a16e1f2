-- Equal shares for all touchpoints of a journey, per campaign.
-- uses: journeys
SELECT
    channel,
    ifnull(source, '(unattributed)') AS source,
    ifnull(medium, '(unattributed)') AS medium,
    ifnull(campaign, '(unattributed)') AS campaign,
    sum(share) AS credited_purchases,
    ifnull(sum(share * purchase_revenue), 0) AS credited_revenue
FROM (SELECT *, 1 / count(*) OVER (PARTITION BY purchase) AS share FROM journeys)
GROUP BY ALL
