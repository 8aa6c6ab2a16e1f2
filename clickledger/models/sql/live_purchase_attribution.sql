-- Live purchases credited from the touchpoints of both the export and the feed.
-- uses: run_starts, stream_touchpoints
WITH pooled AS (
    SELECT
        user_pseudo_id, event_timestamp, channel, campaign,
        row_number() OVER (ORDER BY event_timestamp, place NULLS LAST, event_id) AS turn
    FROM (FROM run_starts UNION ALL BY NAME FROM stream_touchpoints)
),
picked AS (
    SELECT
        p.event_id, p.event_timestamp AS purchase_timestamp, p.user_pseudo_id,
        p.event_value AS purchase_revenue,
        arg_min(t, turn) AS opener,
        coalesce(arg_max(t, turn) FILTER (t.channel != 'direct'), arg_max(t, turn)) AS winner
    FROM latest_streamed_events AS p
    LEFT JOIN pooled AS t
        ON t.user_pseudo_id = p.user_pseudo_id
        AND epoch_us(p.event_timestamp) - epoch_us(t.event_timestamp)
            BETWEEN 1 AND 336 * 3_600_000_000
    WHERE p.event_name = 'purchase'
    GROUP BY ALL
)
SELECT
    * EXCLUDE (opener, winner),
    ifnull(opener.channel, 'unattributed') AS first_click_channel,
    ifnull(opener.campaign, '(unattributed)') AS first_click_campaign,
    opener.event_timestamp AS first_click_timestamp,
    ifnull(winner.channel, 'unattributed') AS last_click_channel,
    ifnull(winner.campaign, '(unattributed)') AS last_click_campaign,
    winner.event_timestamp AS last_click_timestamp
FROM picked
