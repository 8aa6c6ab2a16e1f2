"""Keep the daily and summary marts in sync with the attribution mart."""

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickledger.models.marts import CREDIT_KEY, summarize_channels, summarize_days
from clickledger.plans.history import MAINTENANCE_DIR
from clickledger.storage.warehouse import ATTRIBUTION, DAILY, SUMMARY, Draft, Warehouse

# Summary totals per purchase date. Stored under the attribution mart so a full overwrite drops them.
_CHANNEL_DAYS_PATH = f"{MAINTENANCE_DIR}/channel_days"
_DATE_COLUMN = "purchase_date"


def refresh_reports(warehouse: Warehouse) -> None:
    """Rebuild the daily and summary marts from the stored attribution mart."""
    with warehouse.change() as draft:
        draft_reports(draft, warehouse.read(ATTRIBUTION))


def draft_reports(draft: Draft, attribution: DataFrame) -> None:
    """Stage the daily and summary marts computed from the full attribution mart."""
    draft.write(DAILY, summarize_days(attribution))
    draft.write(SUMMARY, summarize_channels(attribution))


def stage_date_partitions(
    draft: Draft, warehouse: Warehouse, df: DataFrame, dates: Collection[str]
) -> None:
    """Overwrite the attribution partitions for ``dates`` with ``df``, and update the reports.

    Other dates reuse stored per-date totals. They are aggregated only on the first call after a
    full write of the mart.
    """
    if not warehouse.has(ATTRIBUTION):
        draft.write(ATTRIBUTION, df)
        draft_reports(draft, draft.read(ATTRIBUTION))
        return
    updated = draft.write_dates(df, dates)
    updated_totals = summarize_channels(updated, per=[_DATE_COLUMN])
    reader = warehouse.spark.read.schema(updated_totals.schema)
    totals_dir = warehouse.folder / _CHANNEL_DAYS_PATH
    if warehouse.has(DAILY) and totals_dir.exists():
        daily, totals = warehouse.read(DAILY), reader.parquet(totals_dir.path)
    else:
        stored = warehouse.read(ATTRIBUTION)
        daily, totals = summarize_days(stored), summarize_channels(
            stored, per=[_DATE_COLUMN]
        )

    is_unchanged = ~F.col(_DATE_COLUMN).isin(*dates)
    draft.write(
        DAILY,
        daily.filter(is_unchanged)
        .unionByName(summarize_days(updated))
        .hint("rebalance"),
    )
    path = draft.place(_CHANNEL_DAYS_PATH).path
    totals.filter(is_unchanged).unionByName(updated_totals).hint(
        "rebalance"
    ).write.parquet(path)
    sum_exprs = (
        F.sum(name).alias(name)
        for name in totals.columns
        if name not in (_DATE_COLUMN, *CREDIT_KEY)
    )
    draft.write(SUMMARY, reader.parquet(path).groupBy(*CREDIT_KEY).agg(*sum_exprs))
