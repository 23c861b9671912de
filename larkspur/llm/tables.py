"""Reading the corpus tables and drawing the bounded labelled samples that
the classifiers are fitted on."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """One table of the corpus folder, through Spark's reader."""
    return spark.read.parquet(f"{base_dir.rstrip('/')}/{name}.parquet")


def small_table(spark: SparkSession, rows: list[tuple], schema: pa.Schema) -> DataFrame:
    """A DataFrame of a few rows that the driver holds.  From an Arrow table Spark makes
    it part of the plan; from a list of rows it would start Python workers to read it."""
    return spark.createDataFrame(pa.table(
        [pa.array([row[i] for row in rows], field.type) for i, field in enumerate(schema)], schema=schema))


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept out of training: a quarter of all ids,
    chosen by the CRC-32 of the id's decimal text."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2, F.lit(False))


def label_share(labels: DataFrame, label: str) -> float | None:
    """Share of class 1 among the labels that are not held out."""
    return labels.where(~held_out(F.col("doc_id"))).agg(F.avg(F.col(label).cast("double"))).first()[0]


def labelled_sample(documents: DataFrame, labels: DataFrame, label: str,
                    most_per_class: int) -> list[tuple[str, int]]:
    """Texts and 0/1 labels for fitting, at most ``most_per_class`` of each
    class, from rows that are not held out.

    The choice follows a hash of the document id, so it doesn't depend on
    partitioning.  Rows with a null id, label or text are no examples.
    """
    pool = labels.select("doc_id", F.col(label).cast("int").alias("label")).where(
        F.col("doc_id").isNotNull() & F.col("label").isin(0, 1) & ~held_out(F.col("doc_id")))
    picks = [pool.where(F.col("label") == value)
             .orderBy(F.xxhash64("doc_id"), "doc_id").limit(most_per_class) for value in (0, 1)]
    chosen = picks[0].unionByName(picks[1])
    # The chosen side has at most 2 * most_per_class rows of two numbers.
    rows = (documents.select("doc_id", "text").where(F.col("text").isNotNull())
            .join(F.broadcast(chosen), "doc_id").collect())
    rows.sort(key=lambda row: (row["doc_id"], row["text"], row["label"]))
    return [(row["text"], row["label"]) for row in rows]
