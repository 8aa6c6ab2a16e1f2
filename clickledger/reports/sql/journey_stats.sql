-- The size and duration of each purchase's journey.
-- uses: credited_purchases
SELECT
    purchase_event_id, event_timestamp AS purchase_timestamp, purchase_revenue,
    ifnull(len(p.channels), 0) AS touchpoints,
    ifnull(len([c FOR c IN p.channels IF c = 'direct']), 0) AS direct_touchpoints,
    ifnull(len(list_distinct(p.channels)), 0) AS channels,
    opener.age AS micros_since_first_click,
    winner.age AS micros_since_last_click
FROM credited_purchases AS p
