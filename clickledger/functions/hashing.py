"""Hash-based pseudorandom values that are deterministic across partitionings and retries."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_MANTISSA_BITS = 53


def hash_to_uniform(seed: int, *columns: str | Column) -> Column:
    """Hash the seed and columns to a deterministic uniform value in [0, 1)."""
    bits = F.shiftrightunsigned(F.xxhash64(F.lit(seed), *columns), 64 - _MANTISSA_BITS)
    return bits / float(2**_MANTISSA_BITS)
