"""Small synthetic corpora for tests."""

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickledger.sources.literal import create_local_df

# Column names that operators use internally.
CONFLICTING_COLUMNS = """row key range size shard slot text_hash fingerprint component_id score guess draw ids
    piece start length hash words shapes found hits host path rule digest position part copies
    dimensions rank leads _salt _key_0 _hot a.b""".split()


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Build a DataFrame of ``(doc_id, text)`` rows, with extra columns to test name collisions."""
    return with_conflicting_columns(
        create_local_df(spark, rows, "doc_id LONG, text STRING")
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(dict.fromkeys(CONFLICTING_COLUMNS, F.lit("extra")))


def random_text(
    seed: int, num_words: int, alphabet: str = "abcdefghijklmnopqrstuvwxyz"
) -> str:
    """Generate random words that share no long passage with text from another seed."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(2, 8))) for _ in range(num_words)
    )


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def uses_python_worker(df: DataFrame) -> bool:
    return any(
        keyword in get_executed_plan(df) for keyword in ("Python", "Pandas", "InArrow")
    )
