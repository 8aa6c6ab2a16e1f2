"""Rebuild a date range without scanning the full export."""

import uuid
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickledger.models.attribution import LOOKBACK_DAYS, attribute_stored_events
from clickledger.models.purchases import IS_PURCHASE
from clickledger.plans import history
from clickledger.plans.history import History, extract_history_events
from clickledger.plans.incremental import diff_rows
from clickledger.plans.reports import stage_date_partitions
from clickledger.sources.export import read_export, read_export_files
from clickledger.storage.scratch import materialize, scratch_scope
from clickledger.storage.warehouse import Draft, Warehouse

_SHARD_FORMAT = "%Y%m%d"


def rebuild_dates(
    export: str,
    warehouse: Warehouse,
    start_date: str,
    end_date: str,
    lookback_days: int = LOOKBACK_DAYS,
) -> None:
    """Overwrite only the attribution mart partitions in an inclusive ``YYYYMMDD`` date range.

    Reads only the shards for that range and its lookback window, plus one extra day, because shards
    follow the shop's local date and sessions can cross midnight. Events in other shards are ignored
    regardless of their timestamp. Both reports are updated with the mart, and the next merge
    reconciles attribution between the rebuilt dates and all other dates.
    """
    start, end = (_parse_date(date) for date in (start_date, end_date))
    if end < start:
        raise ValueError(f"the range {start_date} to {end_date} is empty")
    earliest_shard = (start - timedelta(days=lookback_days + 1)).strftime(_SHARD_FORMAT)
    dates = {
        (start + timedelta(days=n)).strftime(_SHARD_FORMAT)
        for n in range((end - start).days + 1)
    }

    export_df = read_export(warehouse.spark, export, (earliest_shard, end_date))
    in_range = F.col("event_date").between(start_date, end_date)
    stored_history = History(warehouse)
    with warehouse.change() as draft, scratch_scope(warehouse.spark):
        stored_history.require_lookback(lookback_days)
        events_df = materialize(
            extract_history_events(export_df).filter(in_range | ~F.expr(IS_PURCHASE))
        )
        stage_date_partitions(
            draft, warehouse, attribute_stored_events(events_df, lookback_days), dates
        )
        if stored_history.lookback_days():
            new_files = stored_history.unseen_files(export_df.inputFiles())
            _update_history(
                draft, stored_history, events_df.filter(in_range), in_range, new_files
            )


def _update_history(
    draft: Draft,
    stored_history: History,
    events_df: DataFrame,
    in_range: Column,
    new_files: list[str],
) -> None:
    """Replace in-range history with ``events_df`` and add out-of-range events from ``new_files``."""
    delivery_name = f"rebuild-{uuid.uuid4().hex}"
    history.record_delivery(draft, delivery_name, new_files)
    out_of_range_df = extract_history_events(
        read_export_files(draft.spark, new_files)
    ).filter(~in_range)
    incoming_df = events_df.unionByName(out_of_range_df)
    changed_df = materialize(
        diff_rows(stored_history.events().filter(in_range), incoming_df)
    )
    if weeks := changed_df.agg(F.collect_set("week")).first()[0]:
        merged_df = stored_history.events().filter(~in_range).unionByName(incoming_df)
        history.add_events(
            draft, merged_df.filter(F.col("week").isin(weeks)), delivery_name, weeks
        )
    pending_df = changed_df.unionByName(events_df.filter(IS_PURCHASE)).unionByName(
        stored_history.unsettled()
    )
    history.set_pending_events(draft, pending_df.distinct())


def _parse_date(date: str) -> datetime:
    parsed = datetime.strptime(date, _SHARD_FORMAT)
    if parsed.strftime(_SHARD_FORMAT) != date:
        raise ValueError(f"{date!r} is not written as YYYYMMDD")
    return parsed
