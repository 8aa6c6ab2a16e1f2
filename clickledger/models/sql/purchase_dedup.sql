-- The first purchase of each order.
-- uses: purchase_attribution
SELECT
    purchase_event_id, transaction_id, purchase_date, purchase_timestamp, user_pseudo_id,
    purchase_revenue, first_click_channel, last_click_channel,
    count(*) OVER (PARTITION BY order_key) AS copies
FROM (
    SELECT
        *,
        CASE
            WHEN transaction_id NOT IN ('', '(not set)') THEN 'transaction ' || transaction_id
            WHEN purchase_event_id IS NOT NULL THEN 'event ' || purchase_event_id
            ELSE 'row ' || row_number() OVER ()
        END AS order_key
    FROM purchase_attribution
)
QUALIFY 1 = row_number() OVER (
    PARTITION BY order_key
    ORDER BY purchase_timestamp, purchase_event_id NULLS LAST, purchase_date,
        transaction_id NULLS LAST, purchase_revenue NULLS LAST
)
