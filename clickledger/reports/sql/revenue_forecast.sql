-- A least-squares line with a level per weekday, continued for 14 days.
-- uses: rolling_channel_revenue
WITH history AS (
    SELECT
        *,
        purchase_date - DATE '1970-01-01' AS day,
        avg(day) OVER same_weekday AS mean_day,
        avg(revenue) OVER same_weekday AS mean_revenue
    FROM rolling_channel_revenue
    WINDOW same_weekday AS (PARTITION BY channel, dayofweek(purchase_date))
)
SELECT
    channel,
    purchase_date + 14 AS forecast_date,
    (count(*) OVER series)::INT AS history_days,
    mean_revenue + (day + 14 - mean_day)
        * sum((day - mean_day) * (revenue - mean_revenue)) OVER series
        / sum((day - mean_day) ^ 2) OVER series AS forecast_revenue
FROM history
WINDOW series AS (PARTITION BY channel)
QUALIFY history_days >= 14 AND day + 14 > max(day) OVER series
