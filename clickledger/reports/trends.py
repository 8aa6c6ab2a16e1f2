"""Daily time series and revenue forecasts per channel.

After the first aggregation there is one row per channel and day, so every window here is small.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickledger.functions.instants import shard_date
from clickledger.functions.totals import purchase_totals

# Two weeks give two observations per weekday, the minimum needed to estimate a slope.
MIN_HISTORY_DAYS = 14


def channel_days(attribution: DataFrame) -> DataFrame:
    """Return daily last-click purchases and revenue per channel, zero-filling missing dates."""
    keys = shard_date("purchase_date").alias("day"), F.col("last_click_channel").alias(
        "channel"
    )
    # Each row fills the date gap before it; a channel's last row also fills to the overall end.
    window_spec = "PARTITION BY channel ORDER BY day"
    range_start = (
        f"coalesce(lag(day) OVER ({window_spec}) + 1, min(day) OVER ()) AS since"
    )
    range_end = (
        f"if(lead(day) OVER ({window_spec}) IS NULL, max(day) OVER (), day) AS through"
    )
    return (
        attribution.groupBy(*keys)
        .agg(*purchase_totals())
        .selectExpr("*", range_start, range_end)
        .selectExpr("*", "explode(sequence(since, through)) AS purchase_date")
        .selectExpr(
            "purchase_date",
            "channel",
            "if(purchase_date = day, purchases, 0) AS purchases",
            "if(purchase_date = day, revenue, 0) AS revenue",
        )
    )


def with_rolling_totals(daily: DataFrame, window_days: int = 14) -> DataFrame:
    """Add each channel's purchases and revenue over the ``window_days`` days ending on each day."""
    window = (
        Window.partitionBy("channel")
        .orderBy("purchase_date")
        .rowsBetween(1 - window_days, 0)
    )
    return daily.withColumns(
        {
            f"{name}_{window_days}d": F.sum(name).over(window)
            for name in ("purchases", "revenue")
        }
    )


def forecast_revenue(daily: DataFrame, horizon: int = 14) -> DataFrame:
    """Forecast ``horizon`` days of revenue per channel from a linear trend and weekday intercepts.

    With one intercept per weekday, least squares has a closed form: the slope pools the covariance
    of day and revenue within weekdays, and each weekday's line passes through its own means.
    """
    channel_window = Window.partitionBy("channel")
    weekday_stats = (
        daily.withColumn("day", F.unix_date("purchase_date"))
        .groupBy("channel", F.pmod("day", F.lit(7)).alias("weekday"))
        .agg(
            F.count("*").alias("days"),
            F.max("day").alias("last_day"),
            F.avg("day").alias("mean_day"),
            F.avg("revenue").alias("mean_revenue"),
            F.regr_sxy("revenue", "day").alias("covariation"),
            F.regr_sxx("revenue", "day").alias("variation"),
        )
    )
    slope = F.try_divide(
        F.sum("covariation").over(channel_window),
        F.sum("variation").over(channel_window),
    )
    return (
        weekday_stats.withColumns(
            {
                "slope": slope,
                "history_days": F.sum("days").over(channel_window).cast("int"),
                "last_day": F.max("last_day").over(channel_window),
            }
        )
        .filter(f"history_days >= {MIN_HISTORY_DAYS}")
        .withColumn(
            "day", F.expr(f"explode(sequence(last_day + 1, last_day + {horizon}, 1))")
        )
        .filter("pmod(day, 7) = weekday")
        .selectExpr(
            "channel",
            "date_from_unix_date(day) AS forecast_date",
            "history_days",
            "mean_revenue + slope * (day - mean_day) AS forecast_revenue",
        )
    )
