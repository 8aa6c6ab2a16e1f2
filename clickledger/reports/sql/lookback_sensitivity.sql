-- Both models' credit per channel under four lookbacks.
-- uses: purchase_events, run_starts
WITH picked AS (
    SELECT
        lookback_days, p.purchase_revenue,
        first(channel ORDER BY place) AS opening,
        last(channel ORDER BY channel != 'direct', place) AS winning
    FROM (SELECT *, unnest([1, 7, 14, 30]) AS lookback_days FROM purchase_events) AS p
    LEFT JOIN run_starts AS t
        ON t.user_pseudo_id = p.user_pseudo_id
        AND epoch_us(p.event_timestamp) - epoch_us(t.event_timestamp)
            BETWEEN 1 AND lookback_days * 24 * 3_600_000_000
    GROUP BY lookback_days, p.user_pseudo_id, user_purchase_number, p.purchase_revenue
)
SELECT
    lookback_days,
    ifnull(channel, 'unattributed') AS channel,
    count(*) FILTER (is_first) AS first_click_purchases,
    ifnull(sum(purchase_revenue) FILTER (is_first), 0) AS first_click_revenue,
    count(*) FILTER (NOT is_first) AS last_click_purchases,
    ifnull(sum(purchase_revenue) FILTER (NOT is_first), 0) AS last_click_revenue
FROM (
    SELECT *, unnest([opening, winning]) AS channel, unnest([true, false]) AS is_first FROM picked
)
GROUP BY ALL
