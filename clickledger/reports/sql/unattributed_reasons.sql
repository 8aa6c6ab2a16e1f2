-- Why each date's unattributed purchases have no journey.
-- uses: credited_purchases
WITH explained AS (
    SELECT
        event_date AS purchase_date,
        purchase_revenue,
        CASE
            WHEN user_pseudo_id IS NULL THEN 'no_user'
            WHEN EXISTS (
                FROM tagged_views AS t
                WHERE t.user_pseudo_id = p.user_pseudo_id
                    AND epoch_us(p.event_timestamp) - epoch_us(t.event_timestamp)
                        BETWEEN 1 AND 336 * 3_600_000_000
            ) THEN 'run_began_too_early'
            WHEN EXISTS (
                FROM run_starts AS t
                WHERE t.user_pseudo_id = p.user_pseudo_id
                    AND epoch_us(p.event_timestamp) - epoch_us(t.event_timestamp)
                        > 336 * 3_600_000_000
            ) THEN 'touch_too_old'
            ELSE 'no_earlier_touch'
        END AS reason
    FROM credited_purchases AS p
    WHERE opener IS NULL
)
SELECT purchase_date, reason, count(*) AS purchases, ifnull(sum(purchase_revenue), 0) AS revenue
FROM explained
GROUP BY ALL
