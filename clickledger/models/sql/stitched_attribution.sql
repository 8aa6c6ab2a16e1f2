-- Purchases credited from the touchpoints of all their buyer's browsers.
-- uses: credited_purchases, identity_clusters
SELECT
    purchase_event_id, p.event_timestamp AS purchase_timestamp, p.purchase_revenue, p.person_id,
    ifnull(arg_min(t.channel, place), 'unattributed') AS first_click_channel,
    min(t.event_timestamp) AS first_click_timestamp,
    coalesce(
        arg_max(t.channel, place) FILTER (t.channel != 'direct'), max(t.channel), 'unattributed'
    ) AS last_click_channel,
    coalesce(
        max(t.event_timestamp) FILTER (t.channel != 'direct'), max(t.event_timestamp)
    ) AS last_click_timestamp,
    ifnull(any_value(winner.channel), 'unattributed') AS browser_last_click_channel
FROM (FROM credited_purchases LEFT JOIN identity_clusters USING (user_pseudo_id)) AS p
LEFT JOIN (FROM run_starts JOIN identity_clusters USING (user_pseudo_id)) AS t
    ON t.person_id = p.person_id
    AND epoch_us(p.event_timestamp) - epoch_us(t.event_timestamp) BETWEEN 1 AND 336 * 3_600_000_000
GROUP BY
    p.user_pseudo_id, user_purchase_number,
    purchase_event_id, p.event_timestamp, p.purchase_revenue, p.person_id
