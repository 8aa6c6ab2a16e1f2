"""Incrementally merge new and late-arriving export rows into the stored marts."""

import logging
import math
import re
import uuid
from collections.abc import Callable, Collection

from pyspark.sql import DataFrame, Observation, Window
from pyspark.sql import functions as F

from clickledger.functions.identifiers import SESSION_KEY, USER_KEY
from clickledger.functions.instants import WEEK, period_index
from clickledger.models.attribution import (
    LOOKBACK_DAYS,
    attribute_purchases,
    attribute_stored_events,
    lookback_micros,
)
from clickledger.models.purchases import IS_PURCHASE, extract_purchases
from clickledger.models.touchpoints import (
    IS_PAGE_VIEW,
    extract_touchpoints,
    has_no_hourly_skew,
)
from clickledger.operators.lookup import Lookup
from clickledger.plans import history
from clickledger.plans.history import History
from clickledger.plans.reports import stage_date_partitions, draft_reports
from clickledger.sources.export import file_identity, read_export, read_export_files
from clickledger.storage.scratch import materialize, scratch_scope
from clickledger.storage.warehouse import ATTRIBUTION, Draft, Warehouse

logger = logging.getLogger(__name__)

_DELIVERY_NAME_PATTERN = re.compile(r"[A-Za-z0-9][\w.-]*", re.ASCII)


def stage_attribution(
    draft: Draft, export: DataFrame, lookback_days: int, name: str
) -> None:
    """Stage the full attribution mart and its history in a single scan of the export."""

    def write_mart() -> None:
        with scratch_scope(draft.spark, inside=draft.folder):
            events = History(draft).events()
            draft.write(ATTRIBUTION, attribute_stored_events(events, lookback_days))

    draft.place(ATTRIBUTION)
    history.init_history(draft, lookback_days)
    _ingest_export(draft, export, name, write_mart)


class IncrementalMarts:
    """Incrementally maintains the marts so they match a full build of all ingested data.

    A merge can follow any build, merge or rebuild. It reads the warehouse's event history instead
    of the export, pruned to the weeks around the delivered events. It recomputes the purchases
    those events can affect and overwrites only the date partitions that changed. Marts and history
    are committed atomically. Merges can run in any order, but must not run concurrently.
    """

    def __init__(self, warehouse: Warehouse, lookback_days: int = LOOKBACK_DAYS):
        self.warehouse = warehouse
        self.lookback_days = lookback_days
        self._history = History(warehouse)

    def merge(self, delivery: DataFrame, name: str) -> None:
        """Merge a delivery of export rows, creating the marts if the warehouse is empty.

        ``name`` is the delivery's idempotency key: its rows are applied only once, so an
        interrupted merge can safely be retried.
        """
        if not _DELIVERY_NAME_PATTERN.fullmatch(name):
            raise ValueError(
                f"name deliveries with letters, digits, '.', '_' or '-', not {name!r}"
            )
        with self.warehouse.change() as draft, scratch_scope(self.warehouse.spark):
            self._history.require_lookback(self.lookback_days)
            if self._history.has_delivery(name):
                logger.info("the delivery %s is merged already", name)
            elif self._history.lookback_days():
                self._patch(draft, delivery, name)
            elif self.warehouse.has(ATTRIBUTION):
                raise RuntimeError(
                    "these marts have no history; build them from a whole export"
                )
            else:
                self._start(draft, delivery, name)

    def merge_landed(self, export: str) -> None:
        """Merge the files in the ``export`` directory that have not been ingested yet.

        Marts without a history are rebuilt from the full export.
        """
        self.warehouse.finish_change()
        spark = self.warehouse.spark
        if self._history.lookback_days():
            self.merge_files(read_export(spark, export, verify=False).inputFiles())
        else:
            with self.warehouse.change() as draft:
                self._start(draft, read_export(spark, export), "export")

    def merge_files(self, uris: Collection[str]) -> None:
        """Merge the given export files, skipping paths that were already ingested."""
        self.warehouse.finish_change()
        new_files = self._history.unseen_files(uris)
        if new_files or not (
            self._history.lookback_days() and self._history.is_settled()
        ):
            self.merge(
                read_export_files(self.warehouse.spark, new_files),
                f"files-{uuid.uuid4().hex}",
            )

    def _start(self, draft: Draft, export: DataFrame, name: str) -> None:
        stage_attribution(draft, export, self.lookback_days, name)
        draft_reports(draft, draft.read(ATTRIBUTION))

    def _patch(self, draft: Draft, delivery: DataFrame, name: str) -> None:
        _ingest_export(draft, delivery, name)
        history.set_pending_events(draft, None)
        user_weeks, recomputed = self._attribute_reach(History(draft))
        stored = self.warehouse.read(ATTRIBUTION).filter(
            F.col("purchase_date").isin(_collect_purchase_dates(recomputed))
        )
        week = period_index("purchase_timestamp", WEEK)
        flagged = user_weeks.join(stored.withColumn("week", week), "left")
        dates = _collect_purchase_dates(
            diff_rows(flagged.filter("affected").select(*stored.columns), recomputed)
        )
        logger.info("rewriting %d dates of the attribution mart: %s", len(dates), dates)
        if dates:
            merged = (
                flagged.filter("affected IS NOT TRUE")
                .select(*stored.columns)
                .unionByName(recomputed)
            )
            stage_date_partitions(
                draft,
                self.warehouse,
                merged.filter(merged.purchase_date.isin(dates)),
                dates,
            )

    def _attribute_reach(self, delta: History) -> tuple[Lookup, DataFrame]:
        """Return the user-weeks in scope for ``delta`` and recomputed rows for the affected ones."""
        is_relevant = f"{IS_PURCHASE} OR {USER_KEY} IS NOT NULL"
        changed_events = (
            delta.events().unionByName(self._history.unsettled()).filter(is_relevant)
        )
        users = Lookup(changed_events.select(USER_KEY).distinct(), [USER_KEY])
        session_ends = materialize(
            users.matching(self._history.session_ends()).unionByName(
                delta.session_ends()
            )
        )
        observation = Observation()
        weeks = _find_affected_weeks(
            changed_events, session_ends, lookback_micros(self.lookback_days)
        )
        user_weeks = Lookup(
            weeks.observe(observation, F.collect_set("week").alias("weeks")),
            [USER_KEY, "week"],
        )
        stored = self._history.events().filter(
            F.col("week").isin(*observation.get["weeks"])
        )
        events = materialize(user_weeks.join(stored.unionByName(delta.events())))
        # A session's run of page views may have started arbitrarily long before these weeks.
        sessions = events.select(*SESSION_KEY).distinct()
        boundary_views = user_weeks.join(session_ends, "left_anti").join(
            sessions, list(SESSION_KEY), "left_semi"
        )
        views = events.unionByName(boundary_views, allowMissingColumns=True)
        touchpoints = extract_touchpoints(views, hourly=has_no_hourly_skew(events))
        purchases = extract_purchases(events.filter("affected"))
        return user_weeks, materialize(
            attribute_purchases(purchases, touchpoints, self.lookback_days)
        )


def _ingest_export(
    draft: Draft, export: DataFrame, name: str, *readers: Callable[[], None]
) -> None:
    history.record_delivery(
        draft, name, [file_identity(uri) for uri in export.inputFiles()]
    )
    history.add_events(
        draft, history.extract_history_events(export), name, readers=readers
    )


def _find_affected_weeks(
    changed_events: DataFrame, session_ends: DataFrame, span_micros: int
) -> DataFrame:
    """Return each user's weeks whose purchases may be ``affected``, plus their lookback weeks.

    A changed page view can alter the run-start flag of both itself and the session's next view,
    which may occur much later. Purchases within one lookback window after either are affected.
    """
    views = changed_events.filter(IS_PAGE_VIEW).select(
        *SESSION_KEY, "week", F.lit(True).alias("changed")
    )
    follows_change = F.lag("changed").over(
        Window.partitionBy(*SESSION_KEY).orderBy("week")
    )
    affected_session_weeks = (
        views.union(session_ends.select(*SESSION_KEY, "week", F.lit(False)))
        .groupBy(*SESSION_KEY, "week")
        .agg(F.max("changed").alias("changed"))
        .withColumn("follows_change", follows_change)
        .filter("changed OR follows_change")
    )
    lookback_weeks = math.ceil(span_micros / WEEK)
    return (
        affected_session_weeks.selectExpr(
            USER_KEY, "week AS first", f"week + {lookback_weeks} AS last"
        )
        .union(changed_events.filter(IS_PURCHASE).select(USER_KEY, "week", "week"))
        .withColumn(
            "week", F.expr(f"explode(sequence(first - {lookback_weeks}, last))")
        )
        .groupBy(USER_KEY, "week")
        .agg(F.expr("any(week >= first) AS affected"))
    )


def diff_rows(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Return the distinct rows whose counts differ between the two DataFrames."""
    signed = old_df.withColumn("sign", F.lit(-1)).unionByName(
        new_df.withColumn("sign", F.lit(1))
    )
    net_counts = signed.groupBy(*old_df.columns).agg(F.expr("sum(sign) AS surplus"))
    return net_counts.filter("surplus != 0").drop("surplus")


def _collect_purchase_dates(attribution: DataFrame) -> list[str]:
    return sorted(attribution.agg(F.collect_set("purchase_date")).first()[0])
