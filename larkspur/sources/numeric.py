"""Readers for numeric feature files whose label is the last column.

The Parquet tables carry a ``row_id`` first, then the feature columns in file
order, then the 0/1 label.  Headerless CSV files carry only features and the
label.  An empty cell reads as null and counts as 0 in the design matrix, as
an empty field of a numeric CSV does.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from larkspur.sources.keys import content_keys


def feature_columns(df: DataFrame, key: str | None = "row_id") -> list[str]:
    """The columns between the key (if any) and the last (label) column."""
    cols = df.columns
    start = 1 if key is not None and cols and cols[0] == key else 0
    return cols[start:-1]


def label_column(df: DataFrame) -> str:
    return df.columns[-1]


def read_feature_table(spark: SparkSession, path: str) -> DataFrame:
    """A Parquet feature table as stored."""
    return spark.read.parquet(path)


def read_numeric_csv(spark: SparkSession, path: str, width: int) -> DataFrame:
    """A headerless numeric CSV of ``width`` columns, label last, as
    ``row_id, f1 .. f(width-1), label``; ``row_id`` is a hash of the row's
    values and, where rows repeat, of the repeat's number."""
    schema = T.StructType([T.StructField(f"f{i}", T.DoubleType()) for i in range(1, width)]
                          + [T.StructField("label", T.DoubleType())])
    return content_keys(spark.read.schema(schema).options(header=False).csv(path), "row_id")


def write_numeric_csv(table: DataFrame, path: str) -> int:
    """Write a feature table without its key as headerless CSV files, label
    last and nulls as empty fields; returns the number of fields."""
    fields = feature_columns(table) + [label_column(table)]
    table.select(*fields).write.options(header=False).csv(path)
    return len(fields)


def check_same_width(tables: dict[str, DataFrame]) -> int:
    """The common number of feature columns; raises ValueError otherwise."""
    widths = {name: len(feature_columns(df)) for name, df in tables.items()}
    if len(set(widths.values())) != 1:
        raise ValueError(f"feature files differ in width: {widths}")
    return next(iter(widths.values()))


def design_matrix(df: DataFrame, split: str) -> DataFrame:
    """``(split, row_id, features, label)``: features are ``[1, x1, ..., xd]``
    with nulls as 0, the label a double.  Every stored row is kept."""
    xs = [F.coalesce(F.col(c).cast("double"), F.lit(0.0)) for c in feature_columns(df)]
    return df.select(F.lit(split).alias("split"), F.col("row_id").cast("long").alias("row_id"),
                     F.array(F.lit(1.0), *xs).alias("features"),
                     F.col(label_column(df)).cast("double").alias("label"))


def shape(tables: dict[str, DataFrame]) -> DataFrame:
    """``(split, n_rows, n_features)`` per table, after the width check."""
    width = check_same_width(tables)
    parts = [df.agg(F.count("*").alias("n_rows")).select(
        F.lit(name).alias("split"), "n_rows", F.lit(width).cast("int").alias("n_features"))
        for name, df in tables.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def null_cells(df: DataFrame, split: str) -> DataFrame:
    """``(split, column_name, null_cells)`` for every feature column, zero
    counts included, from one aggregation over the table."""
    cols = feature_columns(df)
    counts = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in cols])
    pairs = F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"),
                                         F.col(c).cast("long").alias("null_cells")) for c in cols]))
    return counts.select(pairs.alias("p")).select(
        F.lit(split).alias("split"), "p.column_name", "p.null_cells")
