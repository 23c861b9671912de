"""Ordinal encoding of string features.

Each distinct label of a feature gets its position (from 0) in ascending
code-point order.  Codes are fitted on the whole table before any split, and
stay plain ordered numbers (no nominal metadata), so tree learners split on
them as thresholds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def code_dictionary(df: DataFrame, columns: list[str]) -> DataFrame:
    """``(feature, label, code)`` for every distinct non-null label.

    The window runs over distinct labels only, whose number is the feature's
    cardinality, not the table size."""
    parts = [df.select(F.lit(c).alias("feature"), F.col(c).cast("string").alias("label"))
             .where(F.col("label").isNotNull()).distinct() for c in columns]
    labels = parts[0]
    for part in parts[1:]:
        labels = labels.unionByName(part)
    order = Window.partitionBy("feature").orderBy("label")
    return labels.withColumn("code", (F.row_number().over(order) - 1).cast("int"))


def apply_codes(df: DataFrame, dictionary: DataFrame, columns: list[str],
                suffix: str = "_code") -> DataFrame:
    """Replace each column in ``columns`` by ``<column><suffix>`` holding its
    code; the dictionary is small (one row per label) and is broadcast."""
    out = df
    for c in columns:
        codes = (dictionary.where(F.col("feature") == c)
                 .select(F.col("label").alias(c), F.col("code").alias(c + suffix)))
        out = out.join(F.broadcast(codes), c, "left")
    return out
