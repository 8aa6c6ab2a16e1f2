"""Live tables in which a new log row can retract earlier results.

A redelivered event may change its timestamp, session or channel, and a late page view may change
the boundaries of a run of views. Streaming aggregations don't support retractions, so these jobs
store the deduplicated events in a table. Its change feed, with both old and new rows, identifies
which part of the result to recompute, and only the delta is written. Each table is bucketed by its
lookup key: events by id, views and purchases by user or hour. A micro-batch reads only the buckets
for the keys it affects.
"""

from abc import abstractmethod

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from clickledger.functions.channels import classify_channel, has_traffic_params
from clickledger.functions.identifiers import SESSION_KEY, USER_KEY
from clickledger.functions.instants import utc_hour
from clickledger.functions.totals import total
from clickledger.ingest.upsert import EventTable
from clickledger.models.attribution import LOOKBACK_DAYS, lookback_micros
from clickledger.models.feed import (
    FEED_ORDER,
    attribute_feed_purchases,
    extract_feed_touchpoints,
)
from clickledger.models.purchases import IS_PURCHASE
from clickledger.models.touchpoints import is_tagged_view, get_latest_views
from clickledger.operators.change_front import EarliestChanges
from clickledger.operators.lookup import Lookup
from clickledger.sources import schemas
from clickledger.storage.buckets import BucketKeys
from clickledger.storage.keyed_table import KeyedTable
from clickledger.storage.scratch import materialize
from clickledger.streaming.live_table import LiveTable

UNTAGGED = "untagged"


class LiveRevision(LiveTable):
    """A table derived from each event's latest record and recomputed where those records change."""

    def apply(self, batch_df: DataFrame, version: int) -> None:
        events = EventTable(self.folder / "events")
        events.merge_as(version, batch_df)
        self.advance(events, version)

    def advance(self, events: EventTable, version: int) -> None:
        """Update the result table to the same version as ``events``."""
        if version == 0:
            self.table.upsert(version, self.compute(events))
        else:
            self.table.revise(version, *self.recompute(events, version))

    def extract(
        self, events: EventTable, version: int, predicate: Column, bucket_col: Column
    ) -> KeyedTable:
        """Sync a table of events matching ``predicate`` to ``version``, bucketed by ``bucket_col``."""
        schema = StructType.fromDDL(schemas.LOG_SCHEMA)
        table = KeyedTable(self.folder / "extract", schema, ["event_id"], [bucket_col])
        for pending_version in range(table.latest_version() + 1, version + 1):
            table.commit(
                pending_version, events.changes(pending_version).filter(predicate)
            )
        return table

    @abstractmethod
    def compute(self, events: EventTable) -> DataFrame:
        """Compute the full result from the first version of ``events``."""

    @abstractmethod
    def recompute(
        self, events: EventTable, version: int
    ) -> tuple[DataFrame, DataFrame]:
        """Return the stored and recomputed result rows that ``version`` can affect."""


class LiveTouchpoints(LiveRevision):
    """Feed touchpoints, with each session's runs recomputed from its earliest change onward."""

    schema = """
        event_id STRING, event_timestamp TIMESTAMP, user_pseudo_id STRING, ga_session_id BIGINT,
        source STRING, medium STRING, campaign STRING, channel STRING
    """
    key = ("event_id",)
    bucket_by = (USER_KEY,)

    def compute(self, events: EventTable) -> DataFrame:
        return extract_feed_touchpoints(events.read(0))

    def recompute(
        self, events: EventTable, version: int
    ) -> tuple[DataFrame, DataFrame]:
        session_changes = EarliestChanges(
            events.changes(version).filter(is_tagged_view()), SESSION_KEY
        )
        user_keys = session_changes.owners
        open_runs = get_latest_views(
            self.table.read(version - 1, session_changes.behind, user_keys), FEED_ORDER
        )
        views_table = self.extract(events, version, is_tagged_view(), F.col(USER_KEY))
        views = views_table.read(version, session_changes.ahead, user_keys)
        touchpoints = extract_feed_touchpoints(
            views.unionByName(open_runs, allowMissingColumns=True)
        )
        stored_df = self.table.read(version - 1, session_changes.ahead, user_keys)
        return stored_df, session_changes.ahead(materialize(touchpoints))


class LiveAttribution(LiveRevision):
    """First- and last-click attribution of the feed's purchases, updated as touchpoints change.

    Only changed user journeys are recomputed, so a different lookback requires a new ``path``.
    """

    schema = """
        event_id STRING, purchase_timestamp TIMESTAMP, user_pseudo_id STRING,
        purchase_revenue DOUBLE,
        first_click_source STRING, first_click_medium STRING, first_click_campaign STRING,
        first_click_channel STRING, first_click_timestamp TIMESTAMP,
        last_click_source STRING, last_click_medium STRING, last_click_campaign STRING,
        last_click_channel STRING, last_click_timestamp TIMESTAMP
    """
    key = ("event_id",)
    bucket_by = (USER_KEY,)

    def __init__(
        self, spark: SparkSession, path: str, lookback_days: int = LOOKBACK_DAYS
    ):
        super().__init__(spark, path)
        self.lookback_days = lookback_days
        self.touchpoints = LiveTouchpoints(spark, (self.folder / "touchpoints").path)

    def advance(self, events: EventTable, version: int) -> None:
        self.touchpoints.advance(events, version)
        super().advance(events, version)

    def compute(self, events: EventTable) -> DataFrame:
        return self._attribute(events.read(0), self.touchpoints.table.read(0))

    def recompute(
        self, events: EventTable, version: int
    ) -> tuple[DataFrame, DataFrame]:
        touchpoints_table = self.touchpoints.table
        lookback = lookback_micros(self.lookback_days)
        changes_df = touchpoints_table.changes(version).unionByName(
            events.changes(version).filter(IS_PURCHASE), allowMissingColumns=True
        )
        user_changes = EarliestChanges(changes_df, [USER_KEY])
        stored_df = self.table.read(
            version - 1,
            lambda df: user_changes.ahead(df, "purchase_timestamp"),
            user_changes.owners,
        )
        purchases_table = self.extract(
            events, version, F.expr(IS_PURCHASE), F.col(USER_KEY)
        )
        purchases = purchases_table.read(
            version, user_changes.ahead, user_changes.owners
        )
        touchpoints = touchpoints_table.read(
            version,
            lambda df: user_changes.ahead(df, lead=lookback),
            user_changes.owners,
        )
        return stored_df, self._attribute(purchases, touchpoints)

    def _attribute(self, events: DataFrame, touchpoints: DataFrame) -> DataFrame:
        return attribute_feed_purchases(
            events, touchpoints, lookback_days=self.lookback_days
        )


class LiveChannelHours(LiveRevision):
    """Events, purchases and revenue per UTC hour and channel, counting each event once."""

    schema = "hour_start TIMESTAMP, channel STRING, events BIGINT, purchases BIGINT, revenue DOUBLE"
    key = ("hour_start", "channel")
    bucket_by = ("hour_start",)

    def compute(self, events: EventTable) -> DataFrame:
        return self._totals(self._placed(events.read(0)).withColumn("events", F.lit(1)))

    def recompute(
        self, events: EventTable, version: int
    ) -> tuple[DataFrame, DataFrame]:
        # Apply net deltas to event counts. Recompute revenue from the few purchase rows, since
        # subtracting a large retracted amount would lose small ones to floating-point rounding.
        changes_df = self._placed(events.changes(version))
        count_deltas = changes_df.groupBy(*self.key).agg(
            F.expr("sum(if(withdrawn, -1, 1)) AS events")
        )
        delta_lookup = Lookup(count_deltas, self.key)
        hour_keys = BucketKeys(delta_lookup.table.select("hour_start"))
        stored_df = self.table.read(version - 1, delta_lookup.matching, hour_keys)
        purchases_table = self.extract(
            events, version, F.expr(IS_PURCHASE), utc_hour("event_timestamp")
        )
        purchases = purchases_table.read(
            version, lambda df: delta_lookup.matching(self._placed(df)), hour_keys
        )
        counts = stored_df.select(*self.key, "events").union(delta_lookup.table)
        combined_df = counts.unionByName(
            self._placed(purchases), allowMissingColumns=True
        )
        return stored_df, self._totals(combined_df)

    @staticmethod
    def _placed(events: DataFrame) -> DataFrame:
        channel = F.when(has_traffic_params(), classify_channel()).otherwise(UNTAGGED)
        return events.withColumns(
            {"hour_start": utc_hour("event_timestamp"), "channel": channel}
        )

    def _totals(self, df: DataFrame) -> DataFrame:
        is_purchase = F.expr(IS_PURCHASE)
        totals = df.groupBy(*self.key).agg(
            total("events").alias("events"),
            F.count_if(is_purchase).alias("purchases"),
            total("event_value", is_purchase).alias("revenue"),
        )
        return totals.filter("events > 0")
