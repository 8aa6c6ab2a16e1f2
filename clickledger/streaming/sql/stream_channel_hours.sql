-- Deduplicated live events per UTC hour and channel.
-- uses: feed_events
SELECT
    date_trunc('hour', event_timestamp AT TIME ZONE 'UTC') AT TIME ZONE 'UTC' AS hour_start,
    ifnull(channel, 'untagged') AS channel,
    count(*) AS events,
    count(*) FILTER (event_name = 'purchase') AS purchases,
    ifnull(sum(event_value) FILTER (event_name = 'purchase'), 0) AS revenue
FROM feed_events
GROUP BY ALL
