"""Approximate nearest neighbours with an adaptive scan of the dimensions.

Vectors are rotated at random, so that the distance over the first d of D
dimensions tells the whole distance ever more surely, and stored in lists
around k-means centres.  A query scans its nearest lists in blocks of columns
and after each block abandons candidates whose partial distance, by a
hypothesis test, is too long.  What is left is measured exactly on the original
vectors.

Centres are fitted on a bounded sample; every vector is indexed.  The sample
also sets each query's bar before it meets a list: within it, the lists to scan
are known to hold twice the neighbours sought.  Long lists are dealt out in parts.  Each stored
vector is shuffled once, however many queries there are: a task holds one part
at a time and lets the queries for it stream past.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from larkspur.llm.tables import read_table

NEAREST = 10
SUPPORT = 2 * NEAREST
QUERY_EVERY = 100
SAMPLE = 16384
MOST_LISTS = 4096
PROBED_SHARE = 0.6
PART_ROWS = 4096
TASK_PARTS = 16
BLOCK = 64
COLUMNS = 16
CONFIDENCE = 2.1
ROUNDING = 1e-9


def _squares(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Squared distances of all rows of ``a`` and ``b``, but for rounding."""
    return (a ** 2).sum(axis=1)[:, None] + (b ** 2).sum(axis=1) - 2 * a @ b.T


@dataclass
class Index:
    """A rotation, the centres of the lists and a sample of the vectors with
    their ids and lists; centres and sample are in rotated coordinates."""

    rotation: np.ndarray
    centres: np.ndarray
    ids: np.ndarray
    sample: np.ndarray
    own: np.ndarray

    def lists(self, vectors: np.ndarray, count: int) -> np.ndarray:
        """The ``count`` nearest lists of every vector."""
        turned = vectors @ self.rotation
        return np.concatenate([np.argsort(_squares(turned[i:i + BLOCK], self.centres), axis=1, kind="stable")[:, :count]
                               for i in range(0, len(turned), BLOCK)] or [np.empty((0, count), np.int64)])

    def bars(self, ids: np.ndarray, vectors: np.ndarray, lists: np.ndarray) -> np.ndarray:
        """The squared distance within which ``lists``, given for each vector, hold
        ``SUPPORT`` sampled vectors of other ids; infinite where they have fewer."""
        bars = np.full(len(ids), np.inf)
        for i in range(0, len(ids) if len(self.ids) > SUPPORT else 0, BLOCK):
            turned = vectors[i:i + BLOCK] @ self.rotation
            probed = np.zeros((len(turned), len(self.centres)), dtype=bool)
            np.put_along_axis(probed, lists[i:i + BLOCK], True, axis=1)
            counted = probed[:, self.own] & (ids[i:i + BLOCK, None] != self.ids)
            far = np.where(counted, _squares(turned, self.sample), np.inf)
            near = np.argpartition(far, SUPPORT - 1, axis=1)[:, :SUPPORT]
            exact = ((self.sample[near] - turned[:, None]) ** 2).sum(axis=2).max(axis=1)
            bars[i:i + BLOCK] = np.where(counted.sum(axis=1) >= SUPPORT, exact, np.inf)
        return bars


def fit_index(ids: np.ndarray, sample: np.ndarray, lists: int, seed: int = 5, passes: int = 8) -> Index:
    """Draw the rotation and run k-means on a sample without repeated rows."""
    rng = np.random.default_rng(seed)
    rotation, _ = np.linalg.qr(rng.normal(size=(sample.shape[1], sample.shape[1])))
    turned = np.unique(sample, axis=0) @ rotation
    centres = turned[rng.choice(len(turned), min(lists, len(turned)), replace=False)]
    for _ in range(passes):
        own = ((centres ** 2).sum(axis=1) - 2 * turned @ centres.T).argmin(axis=1)
        members = np.bincount(own, minlength=len(centres))
        for k in np.flatnonzero(members):
            centres[k] = turned[own == k].mean(axis=0)
    index = Index(rotation, centres, ids, sample @ rotation, np.empty(0))
    index.own = index.lists(sample, 1)[:, 0]
    return index


def scan(queries: np.ndarray, bars: np.ndarray, stored: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Numbers of the queries and stored rows, all in rotated coordinates, that
    may be within the query's bar of each other."""
    dims = stored.shape[1]
    bars = bars + ROUNDING * (queries ** 2).sum(axis=1)
    upto = min(COLUMNS, dims)
    partial = _squares(queries[:, :upto], stored[:, :upto])
    # Reject "this candidate is near enough" when the scaled partial distance is too long.
    most = lambda seen: bars * (seen / dims) * (1 + (CONFIDENCE / np.sqrt(seen) if seen < dims else ROUNDING)) ** 2
    query, row = np.nonzero(partial <= most(upto)[:, None])
    partial = partial[query, row]
    while upto < dims:
        done, upto = upto, min(upto + COLUMNS, dims)
        partial = partial + ((stored[row, done:upto] - queries[query, done:upto]) ** 2).sum(axis=1)
        near = partial <= most(upto)[query]
        query, row, partial = query[near], row[near], partial[near]
    return query, row


def usable(vector) -> F.Column:
    """Whether a vector has only finite components, and not only zeros."""
    finite = lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)) & ~F.isnan(x)
    return F.coalesce(F.forall(vector, finite) & F.exists(vector, lambda x: x != 0), F.lit(False))


class Part:
    """Stored vectors of one part of a list, each row once."""

    def __init__(self, rows: list[pa.RecordBatch], rotation: np.ndarray):
        rows = pa.Table.from_batches(rows)
        _, first = np.unique(rows["row_key"].to_numpy(), return_index=True)
        self.ids = rows["vec_id"].to_numpy()[first]
        self.original = _matrix(rows["embedding"])[first]
        self.turned = self.original @ rotation

    def nearest(self, asked: pa.RecordBatch, rotation: np.ndarray) -> pa.RecordBatch:
        """The ``NEAREST`` stored vectors of other ids within each query's bar."""
        wanted, own = _matrix(asked["embedding"]), asked["vec_id"].to_numpy()
        query, row = scan(wanted @ rotation, asked["bar"].to_numpy(), self.turned)
        other = own[query] != self.ids[row]
        query, row = query[other], row[other]
        score = np.sqrt(((self.original[row] - wanted[query]) ** 2).sum(axis=1))
        order = np.lexsort((self.ids[row], score, query))
        first = np.searchsorted(query[order], query[order])
        order = order[np.arange(len(order)) - first < NEAREST]
        keys = asked["row_key"].to_numpy()[query[order]]
        return pa.RecordBatch.from_arrays(
            [pa.array(own[query[order]]), pa.array(keys), pa.array(self.ids[row[order]]), pa.array(score[order])],
            ["query_id", "query_key", "vec_id", "score"])


def nearest_vectors(embeddings: DataFrame, every: int = QUERY_EVERY) -> DataFrame:
    """query_id, rank, vec_id and score (Euclidean distance) of the 10 nearest
    vectors found for every query, the rows whose vec_id is divisible by
    ``every``; a query is no candidate of its own.

    Null, zero and non-finite vectors, null ids, and vectors of another length
    than most take no part.  Ties go to the smaller vec_id.  Repeated rows count
    once.  Different vectors that share an id are separate queries and
    candidates, but no neighbours of each other.
    """
    spark = embeddings.sparkSession
    rows = embeddings.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>")).where(
        F.col("vec_id").isNotNull() & usable(F.col("embedding"))).withColumn("row_key", F.xxhash64("vec_id", "embedding"))
    lengths = rows.groupBy(F.size("embedding").alias("dims")).agg(
        F.count("*").alias("count")).orderBy(F.desc("count"), "dims").first()
    if lengths is None:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    rows = rows.where(F.size("embedding") == lengths["dims"])
    sample = {r["row_key"]: r for r in rows.orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE).collect()}.values()
    index = fit_index(np.array([r["vec_id"] for r in sample]), np.array([r["embedding"] for r in sample]),
                      min(MOST_LISTS, int(lengths["count"] ** 0.5) + 1))
    probes = max(min(24, len(index.centres)), int(PROBED_SHARE * len(index.centres)))
    shared = spark.sparkContext.broadcast(index)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            # Copies in a batch go here, so a row that repeats very often fills no task.
            _, first = np.unique(batch["row_key"].to_numpy(), return_index=True)
            batch = batch.take(pa.array(first))
            lists = shared.value.lists(_matrix(batch["embedding"]), 1)[:, 0]
            yield batch.append_column("list", pa.array(lists.astype(np.int32)))

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = _matrix(batch["embedding"])
            lists = shared.value.lists(vectors, probes).astype(np.int32)
            bars = shared.value.bars(batch["vec_id"].to_numpy(), vectors, lists)
            yield batch.append_column("lists", pa.array(list(lists), pa.list_(pa.int32()))).append_column(
                "bar", pa.array(bars))

    columns = "vec_id long, embedding array<double>, row_key long"
    stored = rows.mapInArrow(assign, f"{columns}, list int")
    # One row for each list: how many parts it is dealt out in.
    parts = F.broadcast(stored.groupBy("list").agg(F.ceil(F.count("*") / PART_ROWS).cast("int").alias("parts")))
    stored = stored.join(parts, "list").withColumn("part", F.pmod("row_key", "parts").cast("int")).withColumn(
        "bar", F.lit(None).cast("double"))
    asked = (rows.where(F.col("vec_id") % every == 0).dropDuplicates(["vec_id", "row_key"])
             .mapInArrow(ask, f"{columns}, lists array<int>, bar double")
             .withColumn("list", F.explode("lists")).join(parts, "list")
             .withColumn("part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1))))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rotation, place, rows, part = shared.value.rotation, None, [], None
        for batch in batches:
            keys = np.stack([batch[name].to_numpy(zero_copy_only=False) for name in ("list", "part", "asks")], axis=1)
            starts = np.flatnonzero(np.append(True, (keys[1:] != keys[:-1]).any(axis=1))) if len(keys) else []
            for start, end in zip(starts, [*starts[1:], len(keys)]):
                if tuple(keys[start, :2]) != place:
                    place, rows, part = tuple(keys[start, :2]), [], None
                if not keys[start, 2]:
                    rows.append(batch.slice(start, end - start))
                elif rows:
                    part = part or Part(rows, rotation)
                    for i in range(start, end, BLOCK):
                        yield part.nearest(batch.slice(i, min(BLOCK, end - i)), rotation)

    group = ["list", "part", "asks"]
    side = lambda table, asks: table.withColumn("asks", F.lit(asks)).select(
        *group, "vec_id", "row_key", "embedding", "bar")
    tasks = max(4 * spark.sparkContext.defaultParallelism, lengths["count"] // (TASK_PARTS * PART_ROWS))
    hits = (side(stored, 0).unionByName(side(asked, 1)).repartition(tasks, "list", "part")
            .sortWithinPartitions(*group)
            .mapInArrow(search, "query_id long, query_key long, vec_id long, score double"))
    best = Window.partitionBy("query_id", "query_key").orderBy("score", "vec_id")
    return hits.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= NEAREST).select(
        "query_id", "rank", "vec_id", "score")


def _matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    flat = column.flatten().to_numpy(zero_copy_only=False)
    return flat.reshape(len(column), -1) if len(column) else flat.reshape(0, 1)


def vector_neighbours(spark: SparkSession, base_dir: str) -> DataFrame:
    """The nearest neighbours found for one in a hundred embeddings."""
    return nearest_vectors(read_table(spark, base_dir, "embeddings"))
