"""How much a document reads like a target corpus rather than like everything.

Two word-pair models, one of the target documents and one of all documents,
share a vocabulary and their smoothing.  Each document is scored by the
difference of its losses per word: below zero, the target model predicts it
better.  The models are matched in size as well: background counts are scaled
to the number of words in the target, so that rare words cost both alike.

Counts come from every word of every document, and every different word is
told apart, however many there are.  A document's own words are taken out of
both models before it is scored, so target documents have no advantage over
others.

Texts are stored in blocks of documents: the hashes of a block's different
words, and its texts as numbers into them.  A block asks for each of its
different words and word pairs once, from the task where that word or pair of
all blocks is added up, so a pair found in every document moves once for each
block and not once for each document.  No task or driver holds the words of
the whole corpus.
"""

from __future__ import annotations

import uuid
import zlib
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larkspur.llm.arrays import mix64, segment_sums, text_chunks, words_of
from larkspur.llm.tables import held_out, read_table
from larkspur.session import fresh_path

# The edge of a text, as a word hash and as a number into the words of a block.
EDGE = 0
BLOCK_WORDS = 1 << 20
PAIRS_PER_TASK = 1 << 21
PRIOR = 20.0
_STEP = np.uint64(0xD1342543DE82EF95)


def _pack(numbers: np.ndarray) -> bytes:
    """Numbers, most of them with some leading zero bytes, as eight compressed
    byte planes."""
    return zlib.compress(numbers.astype("<u8").view(np.uint8).reshape(-1, 8).T.tobytes(), 1)


def _unpack(packed: bytes) -> np.ndarray:
    planes = np.frombuffer(zlib.decompress(packed), np.uint8).reshape(8, -1)
    return np.ascontiguousarray(planes.T).view("<u8").reshape(-1)


@contextmanager
def _brief_shuffles(spark: SparkSession) -> Iterator[None]:
    """Have Spark drop what a job shuffled when the job ends: nothing reads it
    again, and texts take as much disk as the rest of the scoring."""
    name = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(name, "false")
    spark.conf.set(name, "true")
    try:
        yield
    finally:
        spark.conf.set(name, before)


def _blocks(documents: DataFrame, targets: DataFrame) -> DataFrame:
    """Store all documents as blocks: doc_ids, the number of words of each, the
    hashes of the block's different words and the edge, ascending, the texts end
    to end as numbers into these, and the places of the target documents.

    Blocks are stored in buckets by their number, so that later joins bring
    what belongs to a block to it and leave the blocks where they are.  Only ids
    are moved to find the targets.
    """
    spark = documents.sparkSession

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, data, bounds in text_chunks(batch.column(1)):
                words = words_of(data, bounds)
                rows = batch.slice(first, len(bounds) - 1)
                yield pa.RecordBatch.from_arrays(
                    [rows.column(0), pa.array([words.hashes[a:b].tobytes() for a, b in zip(
                        words.bounds[:-1], words.bounds[1:])], pa.binary())], ["doc_id", "words"])

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        held, size, nth = [], 0, TaskContext.get().partitionId() << 24
        for batch in encode(batches):
            sizes = pc.binary_length(batch.column(1)).to_numpy() // 8
            ends, first = np.cumsum(sizes), 0
            while first < len(batch):
                before = ends[first] - sizes[first]
                last = max(int(np.searchsorted(ends, before + BLOCK_WORDS - size, side="right")), first + (not held))
                if last > first:
                    held.append(batch.slice(first, last - first))
                    size += int(ends[last - 1] - before)
                if last < len(batch):
                    yield block(held, nth)
                    held, size, nth = [], 0, nth + 1
                first = last
        if held:
            yield block(held, nth)

    def block(held: list[pa.RecordBatch], key: int) -> pa.RecordBatch:
        rows = pa.Table.from_batches(held)
        words = rows["words"].to_pylist()
        hashes, numbers = np.unique(np.frombuffer(b"".join([bytes(8), *words]), np.uint64), return_inverse=True)
        return pa.RecordBatch.from_pydict({
            "block": pa.array([key], pa.int64()),
            "doc_ids": pa.array([rows["doc_id"].to_pylist()], pa.list_(pa.int64())),
            "sizes": pa.array([[len(w) // 8 for w in words]], pa.list_(pa.int32())),
            "hashes": pa.array([hashes.view(np.int64)], pa.list_(pa.int64())),
            "words": pa.array([_pack(numbers[1:])], pa.binary())})

    name, buckets = f"word_numbers_{uuid.uuid4().hex}", int(spark.conf.get("spark.sql.shuffle.partitions"))
    (documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
     .mapInArrow(gather, "block long, doc_ids array<long>, sizes array<int>, hashes array<long>, words binary")
     .write.bucketBy(buckets, "block").option("path", fresh_path(spark, "word-numbers")).saveAsTable(name))
    stored = spark.table(name)
    wanted = targets.select(F.col("doc_id").cast("long")).distinct()
    marks = (stored.select("block", F.posexplode("doc_ids").alias("place", "doc_id")).join(wanted, "doc_id")
             .groupBy("block").agg(F.collect_list("place").alias("targets")))
    path = fresh_path(spark, "targets")
    marks.write.parquet(path)
    return stored.join(spark.read.parquet(path).hint("merge"), "block", "left").withColumn(
        "targets", F.coalesce("targets", F.array().cast("array<int>")))


@dataclass
class Pairs:
    """The word pairs of a block's documents, edges included: the numbers of
    both words and of the pair, the document, and each document's bounds among
    them.  ``keys`` are the hashes of the block's different words, then, from
    ``first_pair`` on, those of its different pairs."""

    left: np.ndarray
    right: np.ndarray
    pairs: np.ndarray
    keys: np.ndarray
    first_pair: int
    owners: np.ndarray
    bounds: np.ndarray
    target: np.ndarray

    @classmethod
    def of(cls, hashes: np.ndarray, words: bytes, sizes: np.ndarray, target: np.ndarray) -> Pairs:
        ids = _unpack(words).astype(np.int64)
        ends = np.cumsum(sizes)
        right = np.insert(ids, ends, EDGE)
        left = np.insert(ids, ends - sizes, EDGE)
        # Adding 1 keeps the pair of an empty text, edge and edge, apart from the edge itself.
        keys, pairs = np.unique(mix64((hashes[left] + np.uint64(1)) * _STEP + hashes[right]), return_inverse=True)
        return cls(left, right, pairs, np.concatenate([hashes, keys]), len(hashes),
                   np.repeat(np.arange(len(sizes)), sizes + 1),
                   np.concatenate([[0], np.cumsum(sizes + 1)]), target)

    def counts(self, chosen: np.ndarray | slice = slice(None)) -> np.ndarray:
        """How often each key is found at the chosen positions; a word counts
        where it ends a pair."""
        return np.concatenate([np.bincount(self.right[chosen], minlength=self.first_pair),
                               np.bincount(self.pairs[chosen], minlength=len(self.keys) - self.first_pair)])

    def own_counts(self, numbers: np.ndarray) -> np.ndarray:
        """For every position, how often its document holds the same number."""
        _, at, times = np.unique(self.owners << 32 | numbers, return_inverse=True, return_counts=True)
        return times[at]


def _column(row: pa.Table, name: str) -> np.ndarray:
    return row[name].combine_chunks().flatten().to_numpy(zero_copy_only=False)


def _tables(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    for batch in batches:
        for i in range(len(batch)):
            yield pa.Table.from_batches([batch.slice(i, 1)])


def _pairs(row: pa.Table) -> Pairs:
    sizes = _column(row, "sizes").astype(np.int64)
    target = np.zeros(len(sizes), dtype=bool)
    target[_column(row, "targets")] = True
    return Pairs.of(_column(row, "hashes").view(np.uint64), row["words"][0].as_py(), sizes, target)


def _totals(blocks: DataFrame) -> tuple[int, int, int]:
    """Number of word pairs in all and in target documents, and of different
    words, the edge included."""
    words = lambda sizes: F.aggregate(sizes, F.lit(0).cast("long"), lambda total, size: total + size + 1)
    everywhere, target = blocks.agg(F.sum(words("sizes")), F.sum(words(F.transform(
        "targets", lambda place: F.get("sizes", place))))).first()
    return everywhere or 0, target or 0, blocks.select(F.explode("hashes")).distinct().count()


def losses(pair: np.ndarray, context: np.ndarray, word: np.ndarray, total: np.ndarray, scale: float,
           kinds: int) -> np.ndarray:
    """Loss (nats) of words after their contexts, from counts multiplied by
    ``scale``: pair frequencies that lean on word frequencies, which lean on
    equal chances for all ``kinds`` of words."""
    alone = (word * scale + 1) / (total * scale + kinds)
    return -np.log((pair * scale + PRIOR * alone) / (context * scale + PRIOR))


def score_documents(documents: DataFrame, targets: DataFrame) -> DataFrame:
    """doc_id, n_words, target_loss, background_loss (nats per word, the end of
    the text counting as one) and score, their difference, for every row.

    ``targets`` names the target documents by doc_id.  Null and empty texts
    are scored by the end of the text alone.  Without targets the target model
    gives every word the same chance.  Repeated rows are scored alike, each
    without its own words only; other columns are not read.
    """
    spark = documents.sparkSession
    with _brief_shuffles(spark):
        blocks = _blocks(documents, targets)
        everywhere, in_target, words = _totals(blocks)
    kinds = words + 1  # and one for words never seen
    parts = 1 + everywhere // PAIRS_PER_TASK

    def part_of(keys: np.ndarray) -> np.ndarray:
        # Ranges of hashes, so that keys in ascending order have their parts in order too.
        return ((keys >> np.uint64(32)) * np.uint64(parts) >> np.uint64(32)).astype(np.int64)

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in _tables(batches):
            own = _pairs(row)
            times, target = own.counts(), own.counts(own.target[own.owners])
            order = np.argsort(own.keys)
            keys = own.keys[order]
            used, first = np.unique(part_of(keys), return_index=True)
            cuts = list(zip(first, [*first[1:], len(keys)]))
            pack = lambda values: pa.array([_pack(values[a:b]) for a, b in cuts], pa.binary())
            yield pa.RecordBatch.from_arrays(
                [pa.array(used), pa.array(np.full(len(used), row["block"][0].as_py())),
                 pa.array([_pack(np.diff(keys[a:b], prepend=np.uint64(0))) for a, b in cuts], pa.binary()),
                 pack(times[order]), pack(target[order])], ["part", "block", "keys", "everywhere", "target"])

    def add(asked: pa.Table) -> pa.Table:
        keys = [np.cumsum(_unpack(p.as_py()), dtype=np.uint64) for p in asked["keys"]]
        ends = np.cumsum([len(k) for k in keys])
        _, at = np.unique(np.concatenate(keys), return_inverse=True)
        answers = {}
        for name in ("everywhere", "target"):
            times = np.concatenate([_unpack(p.as_py()) for p in asked[name]])
            total = np.bincount(at, times).astype(np.int64)[at]
            answers[name] = pa.array([_pack(t) for t in np.split(total, ends[:-1])], pa.binary())
        return pa.table({"block": asked["block"], "part": asked["part"], **answers})

    def score(rows: pa.Table, answers: pa.Table) -> pa.Table:
        own = _pairs(rows)
        order = np.argsort(own.keys)
        answers = answers.sort_by("part")
        counts = []
        for name in ("target", "everywhere"):
            total = np.empty(len(order), np.int64)
            total[order] = np.concatenate([_unpack(p.as_py()) for p in answers[name]])
            counts.append([total[own.first_pair + own.pairs], total[own.left], total[own.right]])
        mine = [own.own_counts(own.pairs), own.own_counts(own.left), own.own_counts(own.right)]
        sizes = np.diff(own.bounds)
        result = []
        for found, pairs, inside, scale in ((counts[0], in_target, own.target[own.owners], 1.0),
                                            (counts[1], everywhere, True, in_target / everywhere or 1.0)):
            rest = [c - m * inside for c, m in zip(found, mine)]
            total = pairs - sizes[own.owners] * inside
            result.append(segment_sums(losses(*rest, total, scale, kinds), own.bounds) / sizes)
        return pa.table({"doc_id": rows["doc_ids"].combine_chunks().flatten(),
                         "n_words": sizes - 1, "target_loss": result[0], "background_loss": result[1],
                         "score": result[0] - result[1]})

    answers = (blocks.select("block", "hashes", "words", "sizes", "targets")
               .mapInArrow(ask, "part long, block long, keys binary, everywhere binary, target binary")
               .groupBy("part").applyInArrow(add, "block long, part long, everywhere binary, target binary"))
    return blocks.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(
        score, "doc_id long, n_words long, target_loss double, background_loss double, score double")


def document_cross_entropy(spark: SparkSession, base_dir: str) -> DataFrame:
    """Score all documents against those labelled good and not toxic.  Labels
    of the held-out quarter are not used."""
    labels = read_table(spark, base_dir, "labels")
    good = (labels.where(~held_out(F.col("doc_id"))).groupBy("doc_id")
            .agg(F.min("quality").alias("quality"), F.max("toxic").alias("toxic"))
            .where("quality = 1 and toxic = 0"))
    scored = score_documents(read_table(spark, base_dir, "documents"), good)
    return scored.withColumn("held_out", held_out(F.col("doc_id")))
