-- Neighbouring load times more than 30 minutes apart.
SELECT
    lag(ingested_at) OVER (ORDER BY ingested_at) AS stalled_at,
    ingested_at AS resumed_at,
    (epoch_us(resumed_at) - epoch_us(stalled_at)) / 1e6 AS gap_seconds,
    count(*) AS backlog_rows
FROM streamed_events
GROUP BY ingested_at
QUALIFY gap_seconds > 1800
