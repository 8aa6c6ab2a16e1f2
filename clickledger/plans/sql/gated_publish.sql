-- What becomes of each date's purchases at the publication gate.
-- uses: purchase_attribution
SELECT purchase_date, outcome, count(*) AS purchases, ifnull(sum(purchase_revenue), 0) AS revenue
FROM (
    SELECT
        *,
        CASE
            WHEN user_pseudo_id IS NULL THEN 'no_user'
            WHEN purchase_session_id IS NULL THEN 'no_session'
            WHEN count(*) OVER (PARTITION BY purchase_event_id) > 1 THEN 'repeated_id'
            ELSE 'published'
        END AS outcome
    FROM purchase_attribution
)
GROUP BY ALL
