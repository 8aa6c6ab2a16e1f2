"""Event history and ingestion state shared by full builds, incremental merges and date-range
rebuilds.

The history is stored in a hidden folder inside the attribution mart and is replaced together with
it, so the two stay consistent. It contains these tables:

- ``events``: flattened purchases and tagged page views, partitioned by week and delivery.
- ``session_ends``: each session's last page view per week. Read instead of the full week when only
  the session's channel is needed.
- ``deliveries``: the name and source export files of every ingested delivery.
- ``unsettled``: events changed by a rebuild, whose effect on other dates is pending the next merge.
"""

from collections.abc import Callable, Collection

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickledger.functions.identifiers import USER_KEY
from clickledger.functions.instants import WEEK, period_index
from clickledger.models.staging import stage_events, unpack_params
from clickledger.models.touchpoints import (
    IS_PAGE_VIEW,
    filter_journey_events,
    get_latest_views,
)
from clickledger.session import run_concurrently
from clickledger.sources.export import file_identity
from clickledger.storage.warehouse import ATTRIBUTION, Draft, Warehouse

MAINTENANCE_DIR = f"{ATTRIBUTION}/_upkeep"

_VIEW_SCHEMA = """
    event_date STRING, event_timestamp TIMESTAMP, event_name STRING, user_pseudo_id STRING,
    event_bundle_sequence_id BIGINT, ga_session_id BIGINT,
    source STRING, medium STRING, campaign STRING, week BIGINT
"""
_EVENT_SCHEMA = f"{_VIEW_SCHEMA}, transaction_id STRING, purchase_revenue DOUBLE, total_item_quantity BIGINT"


def extract_history_events(export: DataFrame) -> DataFrame:
    """Extract journey events from the export and add the history's ``week`` partition column."""
    events_df = filter_journey_events(unpack_params(stage_events(export)))
    return events_df.withColumn("week", period_index("event_timestamp", WEEK))


class History:
    """Reader for the history stored in a warehouse, or the part staged in a draft."""

    def __init__(self, warehouse: Warehouse):
        self._folder = warehouse.folder / MAINTENANCE_DIR

    def lookback_days(self) -> int | None:
        """Return the mart's lookback window in days, or ``None`` if there is no history."""
        settings_file = self._folder / "settings.json"
        return (
            settings_file.read_json()["lookback_days"]
            if settings_file.exists()
            else None
        )

    def require_lookback(self, days: int) -> None:
        """Raise if the stored lookback differs from ``days``, so a mart never mixes lookbacks."""
        if self.lookback_days() not in (None, days):
            raise RuntimeError(
                f"these marts have a lookback of {self.lookback_days()} days"
            )

    def has_delivery(self, delivery_name: str) -> bool:
        """Return whether the named delivery has been ingested."""
        return (self._folder / "deliveries" / f"{delivery_name}.json").exists()

    def deliveries(self) -> list[str]:
        """Return the names of all ingested deliveries."""
        return [
            name.removesuffix(".json")
            for name in (self._folder / "deliveries").children()
        ]

    def unseen_files(self, uris: Collection[str]) -> list[str]:
        """Return the export files in ``uris`` that have not been ingested yet."""
        manifests = self._folder / "deliveries"
        ingested = (
            file
            for name in manifests.children()
            for file in (manifests / name).read_json()
        )
        return sorted(set(map(file_identity, uris)).difference(ingested))

    def events(self) -> DataFrame:
        """Read the stored events. Filter on ``week`` for partition pruning."""
        return self._read("events", _EVENT_SCHEMA)

    def session_ends(self) -> DataFrame:
        """Read the last page view per session, week and delivery, for non-null user IDs."""
        return self._read("session_ends", _VIEW_SCHEMA)

    def unsettled(self) -> DataFrame:
        """Read the events that are pending reconciliation after a rebuild."""
        return self._read("unsettled", _EVENT_SCHEMA)

    def is_settled(self) -> bool:
        """Return whether no events are pending, so the mart matches a full build of the history."""
        return not (self._folder / "unsettled").children()

    def _read(self, table: str, schema: str) -> DataFrame:
        folder = self._folder / table
        reader = folder.spark.read.schema(f"{schema}, delivery STRING")
        return reader.parquet(*[folder.path] * folder.exists()).drop("delivery")


def init_history(draft: Draft, lookback_days: int) -> None:
    """Initialize the history for a mart that the draft fully overwrites."""
    draft.place(f"{MAINTENANCE_DIR}/settings.json").write_json(
        {"lookback_days": lookback_days}
    )


def record_delivery(draft: Draft, delivery_name: str, files: Collection[str]) -> None:
    """Write a manifest marking a delivery and its files as ingested."""
    draft.place(f"{MAINTENANCE_DIR}/deliveries/{delivery_name}.json").write_json(
        sorted(files)
    )


def add_events(
    draft: Draft,
    events_df: DataFrame,
    delivery_name: str,
    overwrite_weeks: Collection[int] = (),
    readers: Collection[Callable[[], None]] = (),
) -> None:
    """Write events under ``delivery_name``, replacing the partitions in ``overwrite_weeks``.

    ``readers`` are jobs that need the stored events. They run while ``session_ends`` is written.
    """

    def write_table(table: str, df: DataFrame) -> None:
        path = f"{MAINTENANCE_DIR}/{table}"
        for week in overwrite_weeks:
            draft.place(f"{path}/week={week}").create()
        output_df = df.hint("rebalance", "week").withColumn(
            "delivery", F.lit(delivery_name)
        )
        output_df.write.partitionBy("week", "delivery").parquet(
            (draft.folder / path).path, "append"
        )
        for week in (draft.folder / path).children():
            draft.place(f"{path}/{week}/delivery={delivery_name}")

    write_table("events", events_df)
    page_views_df = (
        History(draft).events().filter(f"{IS_PAGE_VIEW} AND {USER_KEY} IS NOT NULL")
    )
    session_ends_df = get_latest_views(page_views_df, per=["week"])
    run_concurrently(
        draft.spark, lambda: write_table("session_ends", session_ends_df), *readers
    )


def set_pending_events(draft: Draft, events_df: DataFrame | None) -> None:
    """Overwrite the events that the next merge must reconcile; pass ``None`` to clear them."""
    folder = draft.place(f"{MAINTENANCE_DIR}/unsettled")
    if events_df is None:
        folder.create()
    else:
        events_df.write.parquet(folder.path)
