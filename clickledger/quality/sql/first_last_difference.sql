-- How often the two clicks differ, and how often they share their time.
-- uses: purchase_attribution
SELECT
    count(*) AS total_purchases,
    count(*) FILTER (
        (first_click_source, first_click_medium, first_click_campaign)
        != (last_click_source, last_click_medium, last_click_campaign)
    ) AS purchases_with_different_first_last,
    count(*) FILTER (first_click_timestamp = last_click_timestamp) AS purchases_with_same_timestamp
FROM purchase_attribution
