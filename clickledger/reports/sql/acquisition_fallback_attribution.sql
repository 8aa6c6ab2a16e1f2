-- Last-click credit, with the acquisition channel for purchases that have no journey.
-- uses: purchase_attribution
WITH judged AS (
    SELECT
        ecommerce.purchase_revenue,
        (
            SELECT any_value(last_click_channel)
            FROM purchase_attribution AS a
            WHERE a.user_pseudo_id = e.user_pseudo_id
                AND epoch_us(a.purchase_timestamp) = e.event_timestamp
                AND a.last_click_timestamp IS NOT NULL
        ) AS clicked,
        if(
            coalesce(source, medium, name) IS NULL,
            NULL,
            CASE lower(medium)
                WHEN 'cpc' THEN 'paid_search'
                WHEN 'organic' THEN 'organic_search'
                WHEN 'referral' THEN 'referral'
                WHEN '(none)' THEN if(lower(source) = '(direct)', 'direct', 'other')
                ELSE 'other'
            END
        ) AS acquired
    FROM (SELECT *, unnest(traffic_source) FROM export_events) AS e
    WHERE event_name = 'purchase'
)
SELECT
    if(clicked IS NOT NULL, 'touchpoint', if(acquired IS NOT NULL, 'acquisition', 'none')) AS basis,
    coalesce(clicked, acquired, 'unattributed') AS channel,
    count(*) AS purchases, ifnull(sum(purchase_revenue), 0) AS revenue
FROM judged
GROUP BY ALL
