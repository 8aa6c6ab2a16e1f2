-- The tagged views with the shop's own channel rules applied first.
-- uses: tagged_views
SELECT * REPLACE (
    CASE
        WHEN lower(source) = 'pay.shop.example' THEN 'direct'
        WHEN lower(medium) IN ('email', 'social', 'affiliate', 'display') THEN lower(medium)
        ELSE channel
    END AS channel
)
FROM tagged_views
