"""Dashboard metrics and tables."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickledger.functions.channels import TRAFFIC_COLUMNS
from clickledger.functions.identifiers import USER_KEY
from clickledger.functions.instants import shard_date
from clickledger.functions.totals import rounded_desc, percent, purchase_totals, total
from clickledger.models.feed import latest_copies
from clickledger.models.marts import CREDIT_KEY, compare_models
from clickledger.operators.ranking import with_global_rank


def compute_headline_metrics(daily: DataFrame) -> DataFrame:
    """Return one row of totals and percentages over the daily mart; all 0 if it is empty."""
    totals = daily.agg(
        total("total_purchases").alias("total_purchases"),
        total("first_click_purchases").alias("attributed_purchases"),
        total("channel_shift_purchases").alias("channel_shift_purchases"),
        total("unattributed_purchases").alias("unattributed_purchases"),
        total("total_revenue").alias("total_revenue"),
        total("unattributed_revenue").alias("unattributed_revenue"),
    )
    return totals.withColumns(
        {
            "attribution_rate": percent("attributed_purchases", "total_purchases"),
            "channel_shift_rate": percent(
                "channel_shift_purchases", "attributed_purchases"
            ),
            "unattributed_rate": percent("unattributed_purchases", "total_purchases"),
        }
    )


def get_latest_days(daily: DataFrame, count: int = 14) -> DataFrame:
    """Return the daily mart's latest ``count`` dates that have purchases, oldest first."""
    return (
        daily.orderBy(F.desc("purchase_date"))
        .limit(count)
        .withColumn("purchase_date", shard_date("purchase_date"))
        .withColumn("attributed_purchases", F.col("first_click_purchases"))
        .orderBy("purchase_date")
    )


def rank_channels(summary: DataFrame) -> DataFrame:
    """Rank and sort all rows of the summary mart by last-click revenue."""
    sort_keys = [rounded_desc("last_click_revenue"), *CREDIT_KEY]
    return with_global_rank(summary, "ranking", sort_keys).orderBy("ranking")


def get_recent_events(log: DataFrame, count: int = 20) -> DataFrame:
    """Return the latest records of the ``count`` most recently ingested events, newest first.

    Only IDs and ingestion times are shuffled to select the events; full rows are fetched later.
    """
    sort_keys = [F.desc("ingested_at"), "event_id"]
    ingestion_times = log.groupBy("event_id").agg(
        F.max("ingested_at").alias("ingested_at")
    )
    recent_ids = ingestion_times.orderBy(*sort_keys).limit(count).select("event_id")
    return latest_copies(
        log.join(F.broadcast(recent_ids), "event_id", "left_semi")
    ).orderBy(*sort_keys)


def best_campaigns(attribution: DataFrame, count: int = 25) -> DataFrame:
    """Return the top ``count`` campaigns by last-click revenue.

    Unattributed purchases are grouped as a single campaign.
    """
    sort_keys = [
        rounded_desc("last_click_revenue"),
        rounded_desc("first_click_revenue"),
        *TRAFFIC_COLUMNS,
    ]
    return compare_models(attribution, TRAFFIC_COLUMNS).orderBy(*sort_keys).limit(count)


def roll_up_campaigns(attribution: DataFrame) -> DataFrame:
    """Compute last-click subtotals from the grand total (``depth`` 0) down to the campaign (4)."""
    last_click_columns = [
        F.col(f"last_click_{field}").alias(field) for field in CREDIT_KEY
    ]
    depth = (len(CREDIT_KEY) - F.bit_count(F.grouping_id())).alias("depth")
    subtotals = (
        attribution.groupBy(*last_click_columns, USER_KEY)
        .agg(*purchase_totals())
        .rollup(*CREDIT_KEY)
        .agg(
            depth,
            F.sum("purchases").alias("purchases"),
            F.count_distinct(USER_KEY).alias("buyers"),
            F.sum("revenue").alias("revenue"),
        )
    )
    # Spark's rollup returns no rows for empty input, so add a placeholder for the grand total.
    placeholder_total = attribution.sparkSession.sql("SELECT 0 AS depth")
    return (
        subtotals.unionByName(placeholder_total, allowMissingColumns=True)
        .groupBy("depth", *CREDIT_KEY)
        .agg(
            *(
                total(measure).alias(measure)
                for measure in ("purchases", "buyers", "revenue")
            )
        )
    )
