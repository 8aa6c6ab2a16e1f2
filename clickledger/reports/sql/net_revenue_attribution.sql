-- Orders and the latest copy of each refund, by the order's channel under both click models.
-- uses: purchase_dedup
WITH refunds AS (
    SELECT nullif(nullif(transaction_id, ''), '(not set)') AS transaction_id, refund_value
    FROM refund_events AS r
    QUALIFY row_number() OVER (
        PARTITION BY refund_id
        ORDER BY refunded_at DESC, refund_value DESC NULLS LAST, r.transaction_id DESC NULLS LAST
    ) = 1
),
entries AS (
    SELECT
        first_click_channel, last_click_channel, true AS is_order, purchase_revenue AS amount,
        transaction_id IN (SELECT transaction_id FROM refunds) AS has_refund
    FROM purchase_dedup
    UNION ALL
    SELECT first_click_channel, last_click_channel, false, refund_value, false
    FROM refunds LEFT JOIN purchase_dedup USING (transaction_id)
)
SELECT
    model,
    ifnull(if(model = 'first_click', first_click_channel, last_click_channel), 'unmatched')
        AS channel,
    count(*) FILTER (is_order) AS orders,
    count(*) FILTER (has_refund) AS refunded_orders,
    count(*) FILTER (NOT is_order) AS refunds,
    ifnull(sum(amount) FILTER (is_order), 0) AS gross_revenue,
    ifnull(sum(amount) FILTER (NOT is_order), 0) AS refunded_revenue,
    gross_revenue - refunded_revenue AS net_revenue
FROM entries, (VALUES ('first_click'), ('last_click')) AS models (model)
GROUP BY 1, 2
