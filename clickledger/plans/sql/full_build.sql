-- The size and revenue of the seven models.
-- uses: touchpoints, latest_streamed_events, attribution_daily, channel_summary
SELECT
    'staged_events' AS model, 'view' AS stored_as, count(*) AS row_count,
    ifnull(sum(purchase_revenue), 0) AS revenue
FROM staged_events
UNION ALL
SELECT 'purchase_events', 'view', count(*), ifnull(sum(purchase_revenue), 0) FROM purchase_events
UNION ALL
SELECT 'touchpoints', 'view', count(*), NULL FROM touchpoints
UNION ALL
SELECT 'latest_streamed_events', 'view', count(*), ifnull(sum(event_value), 0)
FROM latest_streamed_events
UNION ALL
SELECT 'purchase_attribution', 'table', count(*), ifnull(sum(purchase_revenue), 0)
FROM purchase_attribution
UNION ALL
SELECT 'attribution_daily', 'table', count(*), ifnull(sum(total_revenue), 0) FROM attribution_daily
UNION ALL
SELECT 'channel_summary', 'table', count(*), ifnull(sum(last_click_revenue), 0) FROM channel_summary
