"""Repeatable splits and cross-validation folds.

Rows are ordered by a seeded key hash (:mod:`larkspur.functions.hashing`).
Exact sizes need each row's position in that order.  Instead of sorting
everything in one task, rows are cut into hash-range buckets (the hash is
uniform, so buckets are even); each bucket is counted, a small table of
bucket offsets is built and broadcast (its size is bounded by the number of
buckets), and a row's position is its bucket offset plus its rank inside the
bucket.  The only shuffle is the one that gathers each bucket.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from larkspur.functions.hashing import HASH_BITS

DEFAULT_BUCKET_BITS = 16


def with_position(df: DataFrame, hash_col: str, tie_cols: list[str],
                  bucket_bits: int = DEFAULT_BUCKET_BITS) -> DataFrame:
    """Add ``_pos`` (0-based position in ascending (hash, ties) order) and
    ``_n`` (the number of rows)."""
    bucket = F.shiftright(F.col(hash_col), HASH_BITS - bucket_bits)
    keyed = df.withColumn("_bucket", bucket)
    counts = keyed.groupBy("_bucket").agg(F.count("*").alias("_size"))
    running = Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    # At most 2**bucket_bits rows (65,536 by default, about 1 MB): a single-task
    # window over them is cheap, and the result is small enough to broadcast.
    offsets = counts.select(
        "_bucket",
        F.coalesce(F.sum("_size").over(running), F.lit(0)).alias("_offset"),
        F.sum("_size").over(Window.partitionBy()).alias("_n"))
    inside = Window.partitionBy("_bucket").orderBy(F.col(hash_col), *[F.col(c) for c in tie_cols])
    return (keyed.join(F.broadcast(offsets), "_bucket", "inner")
            .withColumn("_pos", F.col("_offset") + F.row_number().over(inside) - 1)
            .drop("_bucket", "_offset"))


def round_half_up_share(n: Column, tenths: int) -> Column:
    """round(n * tenths / 10) in exact integer arithmetic (halves up)."""
    return F.floor((n * tenths * 2 + 10) / 20).cast("long")


def ceil_share(n: Column, tenths: int) -> Column:
    """ceil(n * tenths / 10) in exact integer arithmetic."""
    return F.floor((n * tenths + 9) / 10).cast("long")


def exact_split(df: DataFrame, hash_col: str, tie_cols: list[str], first_rows: Column,
                first: str = "train", second: str = "test",
                bucket_bits: int = DEFAULT_BUCKET_BITS) -> DataFrame:
    """Label the first ``first_rows`` rows in hash order ``first``, the rest
    ``second``, in a column ``split``; also keeps ``_pos`` and ``_n``.

    ``first_rows`` is an expression of ``_n``, the row count."""
    positioned = with_position(df, hash_col, tie_cols, bucket_bits)
    return positioned.withColumn(
        "split", F.when(F.col("_pos") < first_rows, F.lit(first)).otherwise(F.lit(second)))


def approx_split(df: DataFrame, hash_col: str, percent_first: int = 80,
                 first: str = "train", second: str = "test") -> DataFrame:
    """Shuffle-free split: ``first`` when hash mod 100 < ``percent_first``."""
    return df.withColumn("split", F.when(F.pmod(F.col(hash_col), F.lit(100)) < percent_first,
                                         F.lit(first)).otherwise(F.lit(second)))


def contiguous_folds(pos: Column, n: Column, k: int) -> Column:
    """Fold number (0..k-1) of the row at position ``pos`` of ``n`` rows cut
    into ``k`` contiguous folds, the first ``n mod k`` one row larger."""
    q = F.floor(n / k).cast("long")
    rem = (n - q * k).cast("long")
    big = q + 1
    in_big = pos < big * rem
    return (F.when(in_big, F.floor(pos / big))
            .otherwise(rem + F.floor((pos - big * rem) / F.when(q > 0, q)))).cast("int")
