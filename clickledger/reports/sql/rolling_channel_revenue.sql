-- Every channel on every day, with trailing 14-day totals.
-- uses: purchase_attribution
WITH dated AS (
    SELECT
        strptime(purchase_date, '%Y%m%d')::DATE AS purchase_date,
        last_click_channel AS channel, purchase_revenue, 1 AS one
    FROM purchase_attribution
),
grid AS (
    SELECT
        channel,
        unnest(generate_series(first_day, last_day, INTERVAL 1 DAY))::DATE AS purchase_date
    FROM (
        SELECT DISTINCT
            channel, min(purchase_date) OVER () AS first_day, max(purchase_date) OVER () AS last_day
        FROM dated
    )
)
SELECT
    purchase_date, channel,
    count(one) AS purchases,
    ifnull(sum(purchase_revenue), 0) AS revenue,
    (sum(purchases) OVER fortnight)::BIGINT AS purchases_14d,
    sum(revenue) OVER fortnight AS revenue_14d
FROM grid
LEFT JOIN dated USING (channel, purchase_date)
GROUP BY purchase_date, channel
WINDOW fortnight AS (PARTITION BY channel ORDER BY purchase_date RANGE INTERVAL 13 DAYS PRECEDING)
