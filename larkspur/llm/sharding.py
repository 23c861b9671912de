"""Weighted rendezvous hashing of stable record keys over shards.

Every record draws one pseudo-random number per shard from its key and the
shard's number and goes to the shard with the best draw.  Adding a shard moves
only the records that the new shard wins, about one in (shards + 1), and none
between old shards.  Everything is DataFrame expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from larkspur.llm.tables import read_table

SHARDS = 40
SLOT_BUCKETS = 256


def rendezvous_shard(key: Column, weights: list[float]) -> Column:
    """The shard (0, 1, ...) of each key.  A shard's share of the keys is
    proportional to its weight, which must be positive.

    With u uniform on (0, 1), the largest ``weight / -ln(u)`` wins; on equal
    draws the lower shard does.  A null key hashes like any other value.
    """
    shards = F.array(*[F.struct(F.lit(n).alias("shard"), F.lit(float(w)).alias("weight"))
                       for n, w in enumerate(weights)])

    def draw(one: Column) -> Column:
        drawn = F.shiftrightunsigned(F.xxhash64(key, one["shard"]), 11).cast("double")
        uniform = (drawn + 0.5) / float(1 << 53)
        return F.struct((-F.log(uniform) / one["weight"]).alias("cost"), one["shard"].alias("shard"))

    return F.array_min(F.transform(shards, draw))["shard"]


def with_slots(sharded: DataFrame, shard: str, key: str, buckets: int = SLOT_BUCKETS) -> DataFrame:
    """Number the rows of every shard from 0 without gaps, as ``slot``.

    Rows are ranked within (shard, hash bucket of the key), so no task sorts
    a whole shard; the start of each bucket comes from a table of counts with
    ``shards * buckets`` rows at most.
    """
    rows = sharded.withColumn("_bucket", F.pmod(F.xxhash64(key, F.lit("slot")), F.lit(buckets)))
    counts = rows.groupBy(shard, "_bucket").agg(F.count("*").alias("_count"))
    before = Window.partitionBy(shard).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select(shard, "_bucket",
                           F.coalesce(F.sum("_count").over(before), F.lit(0)).alias("_start"))
    within = Window.partitionBy(shard, "_bucket").orderBy(key)
    return (rows.withColumn("_rank", F.row_number().over(within) - 1)
            .join(F.broadcast(starts), [shard, "_bucket"])
            .withColumn("slot", (F.col("_start") + F.col("_rank")).cast("long"))
            .drop("_bucket", "_rank", "_start"))


def shard_documents(documents: DataFrame, weights: list[float]) -> DataFrame:
    """Place every document: its shard and slot, and the shard it would have
    with one more shard of average weight (``grown_shard``).

    ``size`` is the text's UTF-8 bytes plus 16 for the record's frame.  Null
    texts count as empty, and columns other than doc_id and text are not read.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    key = F.col("doc_id").cast("long")
    placed = documents.select(
        key.alias("doc_id"), (F.octet_length(text) + 16).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"), F.lit("key").alias("law"),
        rendezvous_shard(key, weights).alias("shard"),
        rendezvous_shard(key, [*weights, sum(weights) / len(weights)]).alias("grown_shard"))
    return with_slots(placed, "shard", "doc_id").select(
        "doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard")


def document_shards(spark: SparkSession, base_dir: str) -> DataFrame:
    """All documents over 40 equal shards."""
    return shard_documents(read_table(spark, base_dir, "documents"), [1.0] * SHARDS)
