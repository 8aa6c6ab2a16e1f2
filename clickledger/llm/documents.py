"""Helpers for selecting the standard columns that operators read from a document table."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Composite key that distinguishes rows even when ids are null or duplicated.
ROW_KEY = ("doc_id", "text_hash")


def select_id_and_text(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text``, replacing null text with an empty string."""
    return docs.select(_doc_id(), _text().alias("text"))


def with_row_key(docs: DataFrame, *columns: Column) -> DataFrame:
    """Select the ``ROW_KEY`` columns of each document, followed by ``columns``."""
    return docs.select(_doc_id(), F.xxhash64(_text()).alias("text_hash"), *columns)


def wrap_rows_with_key(docs: DataFrame) -> DataFrame:
    """Nest each row in a ``row`` struct alongside its key to avoid column name collisions."""
    return with_row_key(docs, F.struct("*").alias("row"))


def _doc_id() -> Column:
    return F.col("doc_id").cast("long").alias("doc_id")


def _text() -> Column:
    return F.coalesce(F.col("text").cast("string"), F.lit(""))
