-- The attribution mart over all deliveries.
-- uses: all_deliveries as export_events, purchase_attribution
SELECT * FROM purchase_attribution
