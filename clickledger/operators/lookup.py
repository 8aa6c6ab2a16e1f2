"""A many-to-one join that handles skewed keys and lookup tables of any size."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from clickledger.storage.scratch import materialize

BROADCAST_SETTING = "spark.clickledger.broadcastBytes"
DEFAULT_BROADCAST_BYTES = 64 * 1024 * 1024

# Each hot key is salted across NUM_SALTS tasks. Any other key holds at most about
# 1 / MAX_HOT_KEYS of the rows.
MAX_HOT_KEYS = 2048
NUM_SALTS = 512
SAMPLE_FRACTION = 0.01

_FILTERING_JOINS = ("left_semi", "left_anti")


class Lookup:
    """A lookup table with one row per key, materialized and sized once for joins to large inputs.

    The table is broadcast if its estimated size is within ``spark.clickledger.broadcastBytes``,
    which avoids shuffling the large side. Otherwise both sides are shuffled and the large side's
    hot keys are salted. Detecting hot keys takes an extra scan of the large side, so materialize
    it first if it is expensive to compute. Joins are null-safe: null keys match each other.
    """

    def __init__(self, table: DataFrame, key: Sequence[str]):
        self.key = list(key)
        size_exprs = {
            name: _estimate_bytes_sql(name, dtype) for name, dtype in table.dtypes
        }
        observation = Observation()
        observed = table.observe(
            observation,
            F.expr(f"sum({' + '.join(size_exprs[name] for name in key)}) AS keys"),
            F.expr(f"sum({' + '.join(size_exprs.values())}) AS rows"),
            F.expr("count(*) AS count"),
        )
        self.table = materialize(observed)
        self._bytes = {metric: total or 0 for metric, total in observation.get.items()}
        self.count = self._bytes.pop("count")

    def join(
        self, df: DataFrame, how: str = "inner", on: Sequence[str] | None = None
    ) -> DataFrame:
        """Join ``df`` to the table using ``inner``, ``left``, ``left_semi`` or ``left_anti``.

        ``on`` names the join keys in ``df`` if they differ from the table's. The result has the
        columns of ``df``, plus the table's non-key columns for inner and left joins.
        """
        if how not in ("inner", "left", *_FILTERING_JOINS):
            raise ValueError(
                f"a lookup can't be joined as {how!r}, since salting repeats its rows"
            )
        key_pairs = [
            (column, f"_key_{index}") for index, column in enumerate(on or self.key)
        ]
        table = self.table.withColumnsRenamed(
            {column: alias for column, (_, alias) in zip(self.key, key_pairs)}
        )
        broadcast_threshold = int(
            df.sparkSession.conf.get(BROADCAST_SETTING, str(DEFAULT_BROADCAST_BYTES))
        )
        if (
            self._bytes["keys" if how in _FILTERING_JOINS else "rows"]
            <= broadcast_threshold
        ):
            table = F.broadcast(table)
        else:
            df, table = _salt_hot_keys(df, table, key_pairs)
            key_pairs.append(("_salt", "_key_salt"))
        condition = F.expr(
            " AND ".join(f"{column} <=> {alias}" for column, alias in key_pairs)
        )
        return df.join(table, condition, how).drop(
            "_salt", *(alias for _, alias in key_pairs)
        )

    def matching(self, df: DataFrame) -> DataFrame:
        """Return the rows of ``df`` whose key exists in the lookup table."""
        return self.join(df, "left_semi")


def _estimate_bytes_sql(column: str, dtype: str) -> str:
    """Return SQL that conservatively estimates a value's in-memory size in bytes."""
    if dtype == "string":
        return f"16 + coalesce(octet_length({column}), 0)"
    if dtype.startswith(("array", "map", "struct")):
        return f"16 + 8 * coalesce(octet_length(to_json({column})), 0)"
    return "16"


def _salt_hot_keys(
    df: DataFrame, table: DataFrame, key_pairs: Sequence[tuple[str, str]]
) -> tuple[DataFrame, DataFrame]:
    """Salt the hot keys in ``df`` and replicate their ``table`` rows for every salt value."""
    df_key_hash, table_key_hash = (F.xxhash64(*columns) for columns in zip(*key_pairs))
    # Materialize so that both sides and any retried task see the same sample.
    hot_keys = materialize(
        df.sample(fraction=SAMPLE_FRACTION, seed=0)
        .groupBy(df_key_hash.alias("_hot"))
        .count()
        .orderBy(F.desc("count"))
        .limit(MAX_HOT_KEYS)
        .select("_hot")
    )
    # Hashing row values spreads a key within an input partition; the partition id spreads
    # identical rows from different partitions.
    hashable_cols = (
        df[index] for index, (_, dtype) in enumerate(df.dtypes) if "map<" not in dtype
    )
    salt = F.pmod(F.hash(F.spark_partition_id(), *hashable_cols), F.lit(NUM_SALTS))
    df = (
        df.join(F.broadcast(hot_keys), df_key_hash == F.col("_hot"), "left")
        .withColumn("_salt", F.when(F.col("_hot").isNull(), 0).otherwise(salt))
        .drop("_hot")
    )
    table = (
        table.join(F.broadcast(hot_keys), table_key_hash == F.col("_hot"), "left")
        .withColumn(
            "_key_salt",
            F.expr(f"explode(sequence(0, if(_hot IS NULL, 0, {NUM_SALTS - 1})))"),
        )
        .drop("_hot")
    )
    return df, table
