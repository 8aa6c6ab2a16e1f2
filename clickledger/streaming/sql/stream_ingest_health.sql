-- Log rows, delays and missing fields per UTC hour of loading.
SELECT
    date_trunc('hour', ingested_at AT TIME ZONE 'UTC') AT TIME ZONE 'UTC' AS hour_start,
    count(*) AS loaded_rows,
    count(*) FILTER (delay > 3_600_000_000) AS late_rows,
    count(*) FILTER (delay < 0) AS early_rows,
    max(delay) AS max_delay_micros,
    count(*) - count(user_pseudo_id) AS null_users,
    count(*) - count(ga_session_id) AS null_sessions,
    count(*) - count(event_name) AS null_names
FROM (SELECT *, epoch_us(ingested_at) - epoch_us(event_timestamp) AS delay FROM streamed_events)
GROUP BY ALL
