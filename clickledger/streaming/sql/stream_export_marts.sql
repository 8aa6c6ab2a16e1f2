-- The daily mart over all deliveries.
-- uses: all_deliveries as export_events, attribution_daily
SELECT * FROM attribution_daily
