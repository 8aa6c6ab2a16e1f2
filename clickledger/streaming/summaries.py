"""Live summaries that need no retractions, implemented as streaming aggregations.

Spark's state store holds the running aggregates and emits the rows that a micro-batch changed, so
the cost per batch scales with the batch size rather than the full history.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickledger.functions.identifiers import SESSION_KEY, USER_KEY
from clickledger.functions.instants import HOUR, micros_between, utc_hour
from clickledger.models.feed import latest_copies
from clickledger.models.purchases import IS_PURCHASE
from clickledger.sources import schemas
from clickledger.streaming.live_table import LiveTable


class LiveAggregate(LiveTable):
    """A table that upserts the output of the streaming aggregation defined by ``prepare``."""

    output_mode = "update"

    def apply(self, batch_df: DataFrame, version: int) -> None:
        self.table.upsert(version, batch_df)


class LiveEvents(LiveAggregate):
    """The most recently ingested record per event, with its copy count and first ingestion time."""

    schema = f"{schemas.LOG_SCHEMA}, copies BIGINT, first_ingested_at TIMESTAMP"
    key = ("event_id",)

    def prepare(self, log: DataFrame) -> DataFrame:
        return latest_copies(
            log, copies=F.count("*"), first_ingested_at=F.min("ingested_at")
        )


class LiveSessions(LiveAggregate):
    """Start and end times, distinct event count, and purchase and open-cart flags per session."""

    schema = """
        user_pseudo_id STRING, ga_session_id BIGINT, started_at TIMESTAMP, ended_at TIMESTAMP,
        events BIGINT, purchased BOOLEAN, cart_open BOOLEAN
    """
    key = SESSION_KEY

    def prepare(self, log: DataFrame) -> DataFrame:
        session_events = log.filter("ga_session_id IS NOT NULL")
        # Streaming doesn't support distinct counts, so union in one row per distinct event id.
        # Deduplication has no map-side combine; deduplicating per input partition first emulates
        # one and prevents a heavily duplicated id from skewing a single task.
        distinct_event_ids = (
            session_events.select(
                *SESSION_KEY, "event_id", F.spark_partition_id().alias("split")
            )
            .dropDuplicates()
            .drop("split")
            .dropDuplicates()
        )
        return (
            session_events.select(*SESSION_KEY, "event_timestamp", "event_name")
            .unionByName(distinct_event_ids, allowMissingColumns=True)
            .groupBy(*SESSION_KEY)
            .agg(
                F.min("event_timestamp").alias("started_at"),
                F.max("event_timestamp").alias("ended_at"),
                F.count("event_id").alias("events"),
                F.expr(f"max(if({IS_PURCHASE}, event_timestamp, NULL)) AS bought_at"),
                F.expr(
                    "max(if(event_name = 'add_to_cart', event_timestamp, NULL)) AS carted_at"
                ),
            )
            .selectExpr(
                "* EXCEPT (bought_at, carted_at)",
                "bought_at IS NOT NULL AS purchased",
                "coalesce(carted_at > bought_at, carted_at IS NOT NULL) AS cart_open",
            )
        )


class LiveIngestHealth(LiveAggregate):
    """Total, late and early row counts, maximum delay and null counts per ingestion hour."""

    schema = """
        hour_start TIMESTAMP, loaded_rows BIGINT, late_rows BIGINT, early_rows BIGINT,
        max_delay_micros BIGINT, null_users BIGINT, null_sessions BIGINT, null_names BIGINT
    """
    key = ("hour_start",)

    def prepare(self, log: DataFrame) -> DataFrame:
        delay = micros_between("event_timestamp", "ingested_at")
        return log.groupBy(utc_hour("ingested_at").alias("hour_start")).agg(
            F.count("*").alias("loaded_rows"),
            F.count_if(delay > HOUR).alias("late_rows"),
            F.count_if(delay < 0).alias("early_rows"),
            F.max(delay).alias("max_delay_micros"),
            F.count_if(F.isnull(USER_KEY)).alias("null_users"),
            F.count_if(F.isnull("ga_session_id")).alias("null_sessions"),
            F.count_if(F.isnull("event_name")).alias("null_names"),
        )
