-- Every purchase with its first, last non-direct and very last touchpoint as structs.
-- uses: journeys
SELECT p.*, j.* EXCLUDE (purchase)
FROM purchase_events AS p
LEFT JOIN (
    SELECT
        purchase,
        arg_min(t, place) AS opener,
        coalesce(arg_max(t, place) FILTER (channel != 'direct'), arg_max(t, place)) AS winner,
        arg_max(t, place) AS closer,
        list(channel ORDER BY place) AS channels
    FROM journeys AS t
    GROUP BY purchase
) AS j ON j.purchase = (p.user_pseudo_id, p.user_purchase_number)
