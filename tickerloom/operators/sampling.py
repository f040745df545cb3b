"""Deterministic sampling with a row limit."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def sample_at_most(
    df: DataFrame, limit: int, seed: int, *keys: str, count: int | None = None
) -> DataFrame:
    """Sample ``limit`` rows by a seeded hash of their keys, or return all rows if there are no more than ``limit``.

    A plain sort and limit would send up to ``limit`` rows from every partition to a single task. To avoid this, rows
    are counted and pre-filtered to about twice the sample size. Pass ``count``, if known, to skip the counting scan.
    """
    count = df.count() if count is None else count
    if count <= limit:
        return df
    hash_bucket = F.pmod(F.xxhash64(F.lit(seed), *keys), F.lit(count))
    return (
        df.filter(hash_bucket < 2 * limit + 100)
        .orderBy(hash_bucket, *keys)
        .limit(limit)
    )
