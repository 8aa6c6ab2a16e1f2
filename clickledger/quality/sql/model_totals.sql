-- What each click model credits in all.
-- uses: click_credits
SELECT attribution_model, count(channel) AS purchases, sum(purchase_revenue) AS revenue
FROM (VALUES ('First Click', true), ('Last Click', false)) AS models(attribution_model, is_first)
LEFT JOIN (FROM click_credits WHERE channel != 'unattributed') USING (is_first)
GROUP BY ALL
