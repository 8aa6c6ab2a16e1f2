-- The attribution mart.
-- uses: credited_purchases
SELECT
    purchase_event_id, event_date AS purchase_date, event_timestamp AS purchase_timestamp,
    user_pseudo_id, ga_session_id AS purchase_session_id,
    transaction_id, purchase_revenue, total_item_quantity,
    ifnull(opener.source, '(unattributed)') AS first_click_source,
    ifnull(opener.medium, '(unattributed)') AS first_click_medium,
    ifnull(opener.campaign, '(unattributed)') AS first_click_campaign,
    ifnull(opener.channel, 'unattributed') AS first_click_channel,
    opener.event_timestamp AS first_click_timestamp,
    ifnull(winner.source, '(unattributed)') AS last_click_source,
    ifnull(winner.medium, '(unattributed)') AS last_click_medium,
    ifnull(winner.campaign, '(unattributed)') AS last_click_campaign,
    ifnull(winner.channel, 'unattributed') AS last_click_channel,
    winner.event_timestamp AS last_click_timestamp
FROM credited_purchases
