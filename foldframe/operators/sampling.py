"""Exact, repeatable sampling by seeded hash, without gathering rows in one task.

Each row gets a 64-bit hash of (seed, salt, key). "The n rows with the smallest hashes" (ties
broken by key) is a sample of exactly n rows that does not depend on partitioning, row order or
executor count, and can be recomputed after a failure. Finding the cut-off does not sort the
table: rows are counted per 11-bit hash prefix (at most 2,048 counts reach the driver), the prefix
holding the n-th row is refined by the next 11 bits, and again, and only the rows sharing those
33 bits (about one in eight billion) are ordered. The sample is then a plain filter.

Different purposes must use different salts, or two samples drawn from the same rows would be
correlated (the negatives chosen for rebalancing would crowd into the test part of a split).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SEED = 42
#: Bits of the hash by which rows are counted at a time, and how often the cut-off is refined.
PREFIX_BITS = 11
PREFIXES = 3


def row_hash(key: str, seed: int = SEED, salt: str = "") -> Column:
    return F.xxhash64(F.lit(seed), F.lit(salt), F.col(key))


def _bucket_counts(df: DataFrame, bucket: Column) -> list[tuple[int, int]]:
    rows = df.groupBy(bucket.alias("b")).agg(F.count(F.lit(1)).alias("n")).collect()
    return sorted((r["b"], r["n"]) for r in rows)


def _locate(counts: list[tuple[int, int]], rank: int) -> tuple[int, int]:
    """The bucket holding the rank-th row (1-based) and the number of rows before it."""
    before = 0
    for bucket, n in counts:
        if before + n >= rank:
            return bucket, before
        before += n
    raise ValueError("rank beyond the rows counted")


def smallest_by_hash(df: DataFrame, key: str, n: int, seed: int = SEED, salt: str = "") -> Column:
    """A predicate true for exactly the ``n`` rows of ``df`` with the smallest (hash, key).

    ``key`` must be unique and non-null in ``df``. Raises if ``df`` has fewer than ``n`` rows.
    """
    if n <= 0:
        return F.lit(False)
    h = row_hash(key, seed, salt)
    hashed = df.select(F.col(key).alias("k"), h.alias("h"))
    inside, rank = hashed, n
    for i in range(PREFIXES):
        prefix = F.shiftright("h", 64 - PREFIX_BITS * (i + 1))
        counts = _bucket_counts(inside, prefix)
        if i == 0 and (total := sum(c for _, c in counts)) < n:
            raise ValueError(f"asked for {n} rows but only {total} are available")
        bucket, before = _locate(counts, rank)
        inside, rank = inside.where(prefix == bucket), rank - before
    last = inside.orderBy("h", "k").limit(rank).collect()[-1]
    hc, kc = last["h"], last["k"]
    return (h < F.lit(hc)) | ((h == F.lit(hc)) & (F.col(key) <= F.lit(kc)))


def sample_exact(df: DataFrame, key: str, n: int, seed: int = SEED, salt: str = "") -> DataFrame:
    """Exactly ``n`` rows drawn without replacement, repeatably."""
    return df.where(smallest_by_hash(df, key, n, seed, salt))
