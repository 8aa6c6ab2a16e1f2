-- The latest 14 rows of the daily mart.
-- uses: attribution_daily
SELECT
    * REPLACE (strptime(purchase_date, '%Y%m%d')::DATE AS purchase_date),
    first_click_purchases AS attributed_purchases
FROM (FROM attribution_daily ORDER BY purchase_date DESC LIMIT 14)
ORDER BY 1
