"""A training corpus from raw documents: toxic and poor texts go, one text of
every group of near duplicates stays, sources are mixed to their target
weights, and what is left is tokenised.

Every stage takes (spark, docs, base_dir) and returns a DataFrame; all but the
last keep the columns of ``documents``.  :func:`run` writes each result as
Parquet in the shared work folder and reads it again for the next stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larkspur.llm import bpe, jaccard, mixing, quality, toxicity
from larkspur.llm.tables import read_table
from larkspur.session import fresh_path


ROW_KEY = "_row_key"


def with_row_key(docs: DataFrame) -> DataFrame:
    """Add a hash of id and text, which tells documents apart that have no id
    or share one."""
    return docs.withColumn(ROW_KEY, F.xxhash64("doc_id", "text"))


def drop_toxic(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Keep documents whose toxicity score is below the threshold."""
    model = toxicity.fit_from_tables(spark, docs, base_dir)
    return docs.where(toxicity.toxicity_score(spark, model, F.col("text")) < toxicity.THRESHOLD)


def drop_poor(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Keep documents whose quality score reaches the threshold."""
    model = quality.fit_from_tables(spark, docs, base_dir)
    return docs.where(quality.quality_score(spark, model, F.col("text")) >= quality.THRESHOLD)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Keep the document with the smallest id of every group of near
    duplicates, once; one without an id only if no other has one.  Documents
    without words belong to no group and stay."""
    worded = F.coalesce(F.col("text").rlike(mixing.WORD), F.lit(False))
    rows = with_row_key(docs.where(worded))
    groups = jaccard.similar_documents(rows.select(F.col(ROW_KEY).alias("doc_id"), "text")).select(
        F.col("doc_id").alias(ROW_KEY), "component_id").distinct()
    first = (groups.join(rows.select(ROW_KEY, "doc_id").distinct(), ROW_KEY).groupBy("component_id")
             .agg(F.min(F.struct(F.isnull("doc_id").alias("unnamed"), "doc_id", ROW_KEY)).alias("first"))
             .select(f"first.{ROW_KEY}"))
    kept = rows.join(first, ROW_KEY, "left_semi").dropDuplicates([ROW_KEY])
    return kept.select(docs.columns).unionByName(docs.where(~worded))


def mix_sources(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Bring the sources to their target weights: a document appears as often
    as the mix takes it, which may be never or twice."""
    rows = with_row_key(docs)
    copies = (mixing.mix(rows.select(F.col(ROW_KEY).alias("doc_id"), "text", "source"))
              .groupBy(F.col("doc_id").alias(ROW_KEY)).agg(F.max("copies").alias("copies")).where("copies > 0"))
    return (rows.join(copies, ROW_KEY)
            .withColumn("copies", F.explode(F.sequence(F.lit(1), F.col("copies"))))
            .select(docs.columns))


def tokenise(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Token ids of every document, with digests of the ids and of the text
    decoded from them."""
    vocabulary = bpe.Vocabulary.read(bpe.tokenizer_path())
    return bpe.encode_documents(docs, vocabulary, digests=True)


STAGES = [
    ("toxicity", drop_toxic),
    ("quality", drop_poor),
    ("near duplicates", drop_near_duplicates),
    ("source mix", mix_sources),
    ("tokens", tokenise),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """All stages over the ``documents`` table of ``base_dir``."""
    docs = read_table(spark, base_dir, "documents")
    for name, stage in STAGES:
        path = fresh_path(spark, name.replace(" ", "-"))
        stage(spark, docs, base_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
