-- Each day's unattributed share against the previous calendar day's.
-- uses: attribution_daily
WITH days AS (
    SELECT
        purchase_date, total_purchases AS n, unattributed_purchases AS k,
        strptime(purchase_date, '%Y%m%d')::DATE AS day
    FROM attribution_daily
)
SELECT
    a.purchase_date, a.n AS total_purchases, a.k AS unattributed_purchases,
    a.k / a.n AS unattributed_share,
    b.k / b.n AS previous_share,
    ifnull(10 * a.k * b.n > a.n * (10 * b.k + b.n), false) AS spike
FROM days AS a
LEFT JOIN days AS b ON b.day = a.day - 1
