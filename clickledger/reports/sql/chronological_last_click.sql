-- Each purchase's very last touchpoint.
-- uses: credited_purchases
SELECT
    purchase_event_id, event_timestamp AS purchase_timestamp, purchase_revenue,
    ifnull(closer.source, '(unattributed)') AS source,
    ifnull(closer.medium, '(unattributed)') AS medium,
    ifnull(closer.campaign, '(unattributed)') AS campaign,
    ifnull(closer.channel, 'unattributed') AS channel,
    closer.event_timestamp AS touch_timestamp,
    ifnull(winner.channel, 'unattributed') AS last_click_channel
FROM credited_purchases
