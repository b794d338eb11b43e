"""Deterministic, size-limited sampling for fitting small models."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_HASH_BUCKETS = 2**40


def bounded_sample(df: DataFrame, limit: int, *key_cols: str) -> DataFrame:
    """Sample at most ``limit`` rows by the hash of ``key_cols``, independent of partitioning.

    Rows are pre-filtered so that the final sort sees about twice the limit at any input size.
    """
    hash_bucket = F.pmod(F.xxhash64(*key_cols, F.lit("sample")), F.lit(_HASH_BUCKETS))
    fraction = min(1.0, 2 * limit / max(df.count(), 1))
    return (
        df.filter(hash_bucket < int(fraction * _HASH_BUCKETS))
        .orderBy(hash_bucket)
        .limit(limit)
    )
