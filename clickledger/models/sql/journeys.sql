-- Every purchase with each touchpoint of its journey.
-- uses: purchase_events, run_starts
SELECT
    (p.user_pseudo_id, p.user_purchase_number) AS purchase,
    p.event_date AS purchase_date,
    p.purchase_revenue,
    epoch_us(p.event_timestamp) - epoch_us(t.event_timestamp) AS age,
    t.place, t.source, t.medium, t.campaign, t.channel, t.event_timestamp,
    t.event_date AS touch_date
FROM purchase_events AS p
JOIN run_starts AS t USING (user_pseudo_id)
WHERE age BETWEEN 1 AND 336 * 3_600_000_000
