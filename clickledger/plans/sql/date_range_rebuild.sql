-- The attribution mart for 18 to 24 March 2024.
-- uses: shards_in_range as export_events, purchase_attribution
SELECT * FROM purchase_attribution WHERE purchase_date BETWEEN '20240318' AND '20240324'
