"""Document fingerprints by winnowing.

Every run of ``GRAM`` code points gets a rolling hash, every ``WINDOW``
consecutive hashes give up their smallest (the rightmost one on ties), and
the chosen hashes with their positions are the fingerprint.  Any passage of at
least ``GRAM + WINDOW - 1`` code points that two texts share puts a common
hash into both fingerprints, wherever the passage stands.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType

from larkspur.llm.arrays import distinct, gather_spans, text_chunks
from larkspur.llm.tables import read_table

GRAM, WINDOW = 16, 50
NO_ID = -(1 << 63)
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)


def _geometric(factor: int, n: int) -> np.ndarray:
    out = np.full(n + 1, factor, dtype=np.uint64)
    out[0] = 1
    return np.cumprod(out, dtype=np.uint64)


@dataclass
class Fingerprints:
    """Chosen hashes and their positions; text i has bounds[i] to bounds[i+1]."""

    hashes: np.ndarray
    positions: np.ndarray
    bounds: np.ndarray


def winnow(points: np.ndarray, bounds: np.ndarray) -> Fingerprints:
    """Fingerprint the texts ``points[bounds[i]:bounds[i + 1]]`` of code
    points.  A text shorter than a gram counts as one gram; an empty text has
    an empty fingerprint."""
    n, sizes = len(points), np.diff(bounds)
    if not n:
        return Fingerprints(np.zeros(0, np.uint32), np.zeros(0, np.int64), np.zeros(len(bounds), np.int64))
    # Differences of a running sum, brought back to a common power of the base.
    running = np.zeros(n + 1, dtype=np.uint64)
    np.cumsum((points.astype(np.uint64) + np.uint64(1)) * _geometric(_BASE, n)[:-1], out=running[1:])
    ends = np.repeat(bounds[1:], sizes)
    at = np.arange(n)
    rolled = (running[np.minimum(at + GRAM, ends)] - running[:-1]) * _geometric(_INVERSE, n)[:-1]
    rolled ^= rolled >> np.uint64(32)
    rolled *= np.uint64(0xD6E8FEB86659FD93)
    # A later position makes a smaller key, so a minimum is the rightmost one.
    keys = (rolled & np.uint64(0xFFFFFFFF00000000)) | (np.uint64(0xFFFFFFFF) - at.astype(np.uint64))
    last_gram = np.repeat(np.maximum(bounds[1:] - GRAM, bounds[:-1]), sizes)
    keys[at > last_gram] = np.uint64(0xFFFFFFFFFFFFFFFF)
    lows, span = keys, 1
    while span < WINDOW:
        step = min(span, WINDOW - span)
        shifted = np.full(n, 0xFFFFFFFFFFFFFFFF, dtype=np.uint64)
        shifted[:max(n - step, 0)] = lows[step:]
        lows, span = np.minimum(lows, shifted), span + step
    whole = at + WINDOW - 1 <= last_gram
    chosen = lows[whole]
    short = np.flatnonzero((sizes > 0) & (sizes - GRAM + 1 < WINDOW))
    if len(short):
        spans, offsets = gather_spans(bounds[short], sizes[short])
        chosen = np.concatenate([chosen, np.minimum.reduceat(keys[spans], offsets)])
    positions = distinct(np.uint64(0xFFFFFFFF) - (chosen & np.uint64(0xFFFFFFFF))).astype(np.int64)
    return Fingerprints((keys[positions] >> np.uint64(32)).astype(np.uint32), positions,
                        np.searchsorted(positions, bounds))


def likeness(a: np.ndarray, b: np.ndarray) -> float:
    """Share of common hashes among all hashes of two sorted distinct lists;
    1 for two empty ones."""
    if not len(a) or not len(b):
        return float(len(a) == len(b))
    both = len(np.intersect1d(a, b, assume_unique=True))
    return both / (len(a) + len(b) - both)


def code_points(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Code points of a run of UTF-8 texts, and the texts' bounds among them."""
    points = np.frombuffer(data.tobytes().decode("utf-8").encode("utf-32-le"), dtype=np.uint32)
    leads = np.zeros(len(data) + 1, dtype=np.int64)
    np.cumsum((data & 0xC0) != 0x80, out=leads[1:])
    return points, leads[bounds]


def fingerprint_texts(documents: DataFrame) -> DataFrame:
    """doc_id, hashes array<long> and positions array<int> for every row.

    Null and empty texts have empty arrays; equal texts have equal ones.
    Columns other than doc_id and text are not read.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, data, bounds in text_chunks(batch.column(1)):
                points, at = code_points(data, bounds)
                prints = winnow(points, at)
                places = (prints.positions - np.repeat(at[:-1], np.diff(prints.bounds))).astype(np.int32)
                cuts = pa.array(prints.bounds.astype(np.int32))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(first, len(bounds) - 1),
                     pa.ListArray.from_arrays(cuts, pa.array(prints.hashes.astype(np.int64))),
                     pa.ListArray.from_arrays(cuts, pa.array(places))], ["doc_id", "hashes", "positions"])

    return documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        run, "doc_id long, hashes array<long>, positions array<int>")


def with_next(documents: DataFrame, partitions: int) -> DataFrame:
    """Deal documents out by ranges of doc_id so that each task can pair every
    document with the next one in descending order of doc_id; the lowest is
    followed by the highest.

    Ranges are (cut[i-1], cut[i]].  The first document of a range is its cut,
    so it also goes, marked ``guest``, to the end of the range above.  Only
    the cuts, one number for each partition, pass through the driver.
    Documents that share an id follow each other by their texts, and those
    without one come last, under ``NO_ID``.
    """
    ids = documents.select(
        F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)).alias("doc_id"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    shares = [(i + 1) / partitions for i in range(partitions - 1)]
    found = ids.agg(F.max("doc_id").alias("top"), F.percentile_approx(
        "doc_id", shares or [0.5], 100 * partitions).alias("cuts")).first()
    cuts = np.unique(np.array([*(found["cuts"] or [] if shares else []),
                               found["top"] if found["top"] is not None else 0], dtype=np.int64))

    @F.udf(ArrayType(IntegerType()), useArrow=True)
    def ranges(doc_id: int) -> list[int]:
        own = int(np.searchsorted(cuts, doc_id))
        return [own, (own + 1) % len(cuts)] if cuts[own] == doc_id else [own]

    return (ids.select("doc_id", "text", F.posexplode(ranges("doc_id")).alias("guest", "part"))
            .repartitionById(len(cuts), "part")
            .sortWithinPartitions("guest", F.desc("doc_id"), "text"))


def edited_fingerprints(documents: DataFrame, partitions: int) -> DataFrame:
    """Fingerprint every document and an edited copy of it, and compare them.

    The edited copy has the last half (rounded down) of the code points
    replaced by as many from the start of the next document in descending
    order of doc_id.  ``near_edited`` and ``near_next`` are the likeness of the
    document's fingerprint to those of the copy and of the next document.
    Null texts count as empty; documents without an id come last in that order.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: pa.RecordBatch | None = None
        for batch in batches:
            rows = pa.concat_batches([held, batch]) if held is not None else batch
            guests = rows.column(2).to_numpy(zero_copy_only=False)
            if len(rows) > 1:
                yield from _compare(rows.column(0), rows.column(1), guests)
            held = rows.slice(len(rows) - 1)

    return with_next(documents, partitions).select("doc_id", "text", "guest").mapInArrow(
        run, "doc_id long, n_chars long, edited_sha256 string, fingerprint string, "
             "edited_fingerprint string, near_edited double, near_next double").withColumn(
        "doc_id", F.nullif("doc_id", F.lit(NO_ID)))


def _compare(ids: pa.Array, texts: pa.Array, guests: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Rows for every own document but the last of ``texts``, each followed
    by its next document."""
    first, last = 0, len(texts) - 1
    while first < last:
        start, data, bounds = next(text_chunks(texts.slice(first)))
        if len(bounds) < 3:  # one very long text: take its next one along
            start, data, bounds = next(text_chunks(texts.slice(first, 2), 1 << 62))
        count = len(bounds) - 2
        points, at = code_points(data, bounds)
        sizes = np.diff(at)
        taken = np.minimum(sizes[:-1] // 2, sizes[1:])
        kept = sizes[:-1] - sizes[:-1] // 2
        starts = np.stack([at[:-2], at[1:-1]], axis=1).reshape(-1)
        spans, _ = gather_spans(starts, np.stack([kept, taken], axis=1).reshape(-1))
        edited, cuts = points[spans], np.concatenate([[0], np.cumsum(kept + taken)])
        own, other = winnow(points, at), winnow(edited, cuts)
        mine = [distinct(own.hashes[a:b]) for a, b in zip(own.bounds[:-1], own.bounds[1:])]
        theirs = [distinct(other.hashes[a:b]) for a, b in zip(other.bounds[:-1], other.bounds[1:])]
        show = lambda prints, i: prints.hashes[prints.bounds[i]:prints.bounds[i + 1]].astype(">u4").tobytes().hex()
        out = [i for i in range(count) if not guests[first + i]]
        yield pa.RecordBatch.from_arrays([
            ids.slice(first, count).take(pa.array(out, pa.int64())),
            pa.array(sizes[out], pa.int64()),
            pa.array([hashlib.sha256(edited[cuts[i]:cuts[i + 1]].tobytes().decode("utf-32-le").encode()
                                     ).hexdigest() for i in out], pa.string()),
            pa.array([show(own, i) for i in out], pa.string()),
            pa.array([show(other, i) for i in out], pa.string()),
            pa.array([likeness(mine[i], theirs[i]) for i in out], pa.float64()),
            pa.array([likeness(mine[i], mine[i + 1]) for i in out], pa.float64()),
        ], ["doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited",
            "near_next"])
        first += count


def document_fingerprints(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fingerprints of every document and of its edited copy."""
    return edited_fingerprints(read_table(spark, base_dir, "documents"),
                               int(spark.conf.get("spark.sql.shuffle.partitions")))
