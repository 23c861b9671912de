"""Row keys for files that carry none."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ROWS_PER_STEP = 4096


def numbered_copies(df: DataFrame, name: str) -> DataFrame:
    """Number equal rows 1, 2, ... in a ``long`` column ``name``, put last.

    Equal rows are counted before the shuffle and copied out again afterwards,
    in steps, so one row repeated any number of times is cheap."""
    step = F.lit(ROWS_PER_STEP)
    counted = df.groupBy(*df.columns).agg(F.count("*").alias("_rows"))
    steps = counted.withColumn("_from", F.explode(
        F.sequence(F.lit(1).cast("long"), F.col("_rows"), step.cast("long"))))
    return steps.select(*df.columns, F.explode(
        F.sequence("_from", F.least(F.col("_from") + step - 1, F.col("_rows")))).alias(name))


def content_keys(df: DataFrame, name: str) -> DataFrame:
    """Put a ``long`` key column ``name`` before the columns of ``df``.

    The key hashes a row's values and, for repeated rows, the number of the
    repeat, so it does not depend on how files are split or on the number of
    cores."""
    # Nulls are skipped by the hash, so each value comes with its null mark.
    values = [part for c in df.columns for part in (F.col(c), F.col(c).isNull())]
    return numbered_copies(df, "_nth").select(F.xxhash64(*values, "_nth").alias(name), *df.columns)
