-- Every purchase with its id and its number among the user's purchases.
-- uses: staged_events
SELECT
    user_pseudo_id || strftime(event_timestamp AT TIME ZONE 'UTC', '::%Y-%m-%d %H:%M:%S.%f::')
        || ifnull(event_bundle_sequence_id, 0) AS purchase_event_id,
    event_date, event_timestamp, user_pseudo_id, ga_session_id, event_bundle_sequence_id,
    transaction_id, purchase_revenue, total_item_quantity,
    row_number() OVER (
        PARTITION BY user_pseudo_id
        ORDER BY event_timestamp, event_bundle_sequence_id NULLS FIRST, ifnull(transaction_id, ''),
            event_date, ga_session_id NULLS FIRST, transaction_id NULLS FIRST,
            purchase_revenue NULLS FIRST, total_item_quantity NULLS FIRST
    ) AS user_purchase_number
FROM staged_events
WHERE event_name = 'purchase'
