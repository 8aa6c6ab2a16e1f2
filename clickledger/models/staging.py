"""Staging model with one flattened, typed row per exported event."""

from pyspark.sql import DataFrame

from clickledger.functions.channels import TRAFFIC_COLUMNS
from clickledger.functions.params import require_unique_param, param_int, param_text

UNKNOWN_TRAFFIC = "(unknown)"


def stage_events(export: DataFrame) -> DataFrame:
    """Flatten the export's structs and convert epoch microseconds to timestamps.

    Rows are not filtered or deduplicated, strings are not normalized, and ``event_params`` is
    passed through unchanged.
    """
    return export.selectExpr(
        "event_date",
        "timestamp_micros(event_timestamp) AS event_timestamp",
        "event_name",
        "user_pseudo_id",
        "timestamp_micros(user_first_touch_timestamp) AS user_first_touch_timestamp",
        "event_bundle_sequence_id",
        f"coalesce(traffic_source.source, '{UNKNOWN_TRAFFIC}') AS traffic_source",
        f"coalesce(traffic_source.medium, '{UNKNOWN_TRAFFIC}') AS traffic_medium",
        f"coalesce(traffic_source.name, '{UNKNOWN_TRAFFIC}') AS traffic_campaign",
        "ecommerce.transaction_id",
        "ecommerce.purchase_revenue",
        "ecommerce.total_item_quantity",
        "event_params",
    )


def unpack_params(events: DataFrame, strict: bool = False) -> DataFrame:
    """Replace ``event_params`` with the session id and event-level traffic columns.

    Duplicate keys resolve to the first entry, or raise an error if ``strict`` is set.
    """
    param_cols = {"ga_session_id": param_int("ga_session_id")}
    param_cols.update({key: param_text(key) for key in TRAFFIC_COLUMNS})
    if strict:
        param_cols = {
            key: require_unique_param(key, value) for key, value in param_cols.items()
        }
    return events.withColumns(param_cols).drop("event_params")
