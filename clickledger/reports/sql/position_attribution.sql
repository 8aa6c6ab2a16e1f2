-- 40% for each end of a journey and 20% for its middle, per channel.
-- uses: journeys
WITH placed AS (
    SELECT
        *,
        count(*) OVER (PARTITION BY purchase) AS size,
        row_number() OVER (PARTITION BY purchase ORDER BY place) AS step
    FROM journeys
)
SELECT
    channel,
    sum(share) AS credited_purchases,
    ifnull(sum(share * purchase_revenue), 0) AS credited_revenue
FROM (
    SELECT
        *,
        CASE
            WHEN size <= 2 THEN 1 / size
            WHEN step IN (1, size) THEN 0.4
            ELSE 0.2 / (size - 2)
        END AS share
    FROM placed
)
GROUP BY ALL
