-- How far three data sets lag behind 3 April 2024.
-- uses: attribution_daily
SELECT
    dataset,
    newest::DATE AS newest_date,
    (DATE '2024-04-03' - newest_date)::INT AS days_behind,
    days_behind IS NULL OR days_behind > 1 AS stale
FROM (
    SELECT 'export' AS dataset, max(strptime(event_date, '%Y%m%d')) AS newest FROM export_events
    UNION ALL
    SELECT 'daily_mart', max(strptime(purchase_date, '%Y%m%d')) FROM attribution_daily
    UNION ALL
    SELECT 'event_log', max(ingested_at AT TIME ZONE 'UTC') FROM streamed_events
)
