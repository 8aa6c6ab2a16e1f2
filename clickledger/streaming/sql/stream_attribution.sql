-- Live purchases credited from the feed's touchpoints.
-- uses: stream_touchpoints
WITH picked AS (
    SELECT
        p.event_id, p.event_timestamp AS purchase_timestamp, p.user_pseudo_id,
        p.event_value AS purchase_revenue,
        first(t ORDER BY t.event_timestamp, t.event_id) AS opener,
        last(t ORDER BY t.channel != 'direct', t.event_timestamp, t.event_id) AS winner
    FROM latest_streamed_events AS p
    LEFT JOIN stream_touchpoints AS t
        ON t.user_pseudo_id = p.user_pseudo_id
        AND epoch_us(p.event_timestamp) - epoch_us(t.event_timestamp)
            BETWEEN 1 AND 336 * 3_600_000_000
    WHERE p.event_name = 'purchase'
    GROUP BY ALL
)
SELECT
    * EXCLUDE (opener, winner),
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
FROM picked
