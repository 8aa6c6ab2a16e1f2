-- Purchases per order of their channels' first appearances.
-- uses: credited_purchases
SELECT
    ifnull(
        array_to_string([c FOR c, i IN channels IF list_position(channels, c) = i], ' > '),
        'unattributed'
    ) AS path,
    count(*) AS purchases, ifnull(sum(purchase_revenue), 0) AS revenue,
    purchases / (SELECT count(*) FROM credited_purchases) AS purchase_share
FROM credited_purchases
GROUP BY 1
