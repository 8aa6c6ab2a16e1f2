"""Typed accessors for the ``event_params`` array of an export row.

The array may be null, and a key may be missing or duplicated. The first matching entry is used,
and only the value field of the requested type is read. The lookups use ``array_position``
rather than a lambda so that the scan stays inside whole-stage code generation.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F


def param_int(key: str) -> Column:
    """Return the integer value of the parameter ``key``, or null."""
    # Selecting the field before indexing lets the Parquet scan prune the much larger string field.
    return F.get("event_params.value.int_value", _param_index(key))


def param_text(key: str) -> Column:
    """Return the string value of the parameter ``key``, or null."""
    return F.get("event_params", _param_index(key))["value"]["string_value"]


def require_unique_param(key: str, value: Column) -> Column:
    """Return ``value``, failing the job if an event has duplicate entries for ``key``."""
    keys = F.col("event_params.key")
    repeated = F.size(keys) - F.size(F.array_remove(keys, key)) > 1
    return F.when(
        repeated, F.raise_error(f"an event repeats the parameter {key}")
    ).otherwise(value)


def _param_index(key: str) -> Column:
    return (F.array_position("event_params.key", key) - 1).cast("int")
