"""Joins of a large fact table to a dimension whose keys may be skewed.

A dimension small enough to broadcast is broadcast, after its estimated size
is checked.  Otherwise both sides are shuffled on the key, and keys carrying
many fact rows are salted: their fact rows are spread over ``salt_buckets``
sub-keys and the matching dimension rows are copied once per sub-key, so no
single task receives a hot key's whole share of the fact table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DEFAULT_BROADCAST_BYTES = 64 * 1024 * 1024
DEFAULT_HOT_ROWS = 1_000_000
DEFAULT_MAX_HOT_KEYS = 10_000
DEFAULT_SALT_BUCKETS = 32


def estimated_bytes(df: DataFrame) -> int | None:
    """The optimizer's size estimate for ``df``, in bytes, or None when the
    session does not expose plan statistics."""
    try:
        size = df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    except AttributeError:
        return None
    return int(size if isinstance(size, int) else size.toString())


def hot_keys(fact: DataFrame, key: str, hot_rows: int = DEFAULT_HOT_ROWS,
             max_keys: int = DEFAULT_MAX_HOT_KEYS) -> DataFrame:
    """Keys holding at least ``hot_rows`` fact rows, at most ``max_keys`` of
    them (the heaviest first).  Keys left out are joined without a salt, which
    is still exact; the cap only bounds what is broadcast."""
    counts = fact.groupBy(key).count()
    return (counts.where(F.col("count") >= hot_rows)
            .orderBy(F.desc("count"), F.col(key))
            .limit(max_keys)
            .select(key, F.lit(True).alias("_hot")))


def skew_safe_join(fact: DataFrame, dim: DataFrame, key: str, how: str = "inner",
                   broadcast_bytes: int = DEFAULT_BROADCAST_BYTES,
                   hot_rows: int = DEFAULT_HOT_ROWS,
                   max_hot_keys: int = DEFAULT_MAX_HOT_KEYS,
                   salt_buckets: int = DEFAULT_SALT_BUCKETS,
                   dim_bytes: int | None = None) -> DataFrame:
    """Equi-join ``fact`` to ``dim`` on the column ``key``.

    ``how`` is ``inner`` or ``left`` (fact rows kept).  The result has the
    columns of ``fact`` followed by those of ``dim`` other than ``key``.
    ``dim_bytes`` is a known bound on the dimension's size; without it the
    optimizer's estimate is used (for a join that estimate is a cross-product
    bound, so callers that know better pass their own).
    """
    if how not in ("inner", "left"):
        raise ValueError("how must be 'inner' or 'left'")
    size = estimated_bytes(dim) if dim_bytes is None else dim_bytes
    if size is not None and size <= broadcast_bytes:
        return fact.join(F.broadcast(dim), key, how)

    hot = F.broadcast(hot_keys(fact, key, hot_rows, max_hot_keys))
    salt_of_row: Column = F.pmod(F.xxhash64(*[F.col(c) for c in fact.columns]),
                                 F.lit(salt_buckets))
    salted_fact = (fact.join(hot, key, "left")
                   # Null keys match nothing, so any sub-key will do for them.
                   .withColumn("_salt", F.when(F.col("_hot") | F.col(key).isNull(), salt_of_row)
                               .otherwise(F.lit(0)))
                   .drop("_hot"))
    salted_dim = (dim.join(hot, key, "left")
                  .withColumn("_salt", F.explode(
                      F.when(F.col("_hot"), F.sequence(F.lit(0), F.lit(salt_buckets - 1)))
                      .otherwise(F.array(F.lit(0)))))
                  .drop("_hot"))
    # xxhash64 gives a long; the dimension side carries ints.
    salted_fact = salted_fact.withColumn("_salt", F.col("_salt").cast("int"))
    return salted_fact.join(salted_dim, [key, "_salt"], how).drop("_salt")


def stream_join(fact: DataFrame, dim: DataFrame, key: str, broadcast_bytes: int = DEFAULT_BROADCAST_BYTES,
                salt_buckets: int = DEFAULT_SALT_BUCKETS, dim_bytes: int | None = None) -> DataFrame:
    """Inner join of a stream to a static dimension on the column ``key``.

    The keys of a stream can't be counted before they arrive, so beyond
    ``broadcast_bytes`` every key is spread over ``salt_buckets`` sub-keys and
    the whole dimension is copied once per sub-key."""
    size = estimated_bytes(dim) if dim_bytes is None else dim_bytes
    if size is not None and size <= broadcast_bytes:
        return fact.join(F.broadcast(dim), key)
    salt = F.pmod(F.xxhash64(*fact.columns), F.lit(salt_buckets)).cast("int")
    copies = dim.withColumn("_salt", F.explode(F.sequence(F.lit(0), F.lit(salt_buckets - 1))))
    return fact.withColumn("_salt", salt).join(copies, [key, "_salt"]).drop("_salt")
