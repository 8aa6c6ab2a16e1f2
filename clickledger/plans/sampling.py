"""Sample the export for experiments, by user so that journeys stay intact."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickledger.functions.hashing import hash_to_uniform
from clickledger.functions.identifiers import USER_KEY
from clickledger.sources.export import read_export

SAMPLE_FRACTION = 0.1


def write_user_sample(
    export: DataFrame, path: str, fraction: float = SAMPLE_FRACTION, seed: int = 0
) -> DataFrame:
    """Write all export rows for a fraction of users to a new directory, and return them.

    Sampling is a deterministic hash of the user id and seed, so it selects the same users from
    every delivery and needs no shuffle. Rows with a null user id are dropped.
    """
    if not 0 < fraction <= 1:
        raise ValueError(f"the fraction must be above 0 and at most 1, not {fraction}")
    export.filter(
        F.isnotnull(USER_KEY) & (hash_to_uniform(seed, USER_KEY) < fraction)
    ).write.parquet(path)
    return read_export(export.sparkSession, path)
