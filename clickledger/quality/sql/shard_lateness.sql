-- Events by the days from their date at the shop, five hours behind UTC, to their shard's date.
-- uses: staged_events
SELECT
    (
        strptime(event_date, '%Y%m%d')::DATE
        - ((event_timestamp AT TIME ZONE 'UTC') - INTERVAL 5 HOUR)::DATE
    )::INT AS days_late,
    count(*) AS events,
    count(*) FILTER (event_name = 'purchase') AS purchases,
    ifnull(sum(purchase_revenue) FILTER (event_name = 'purchase'), 0) AS revenue
FROM staged_events
GROUP BY ALL
