"""Text quality scores from a factorisation machine over hashed words,
structure statistics and metadata.

The machine adds to a linear model the interactions of all feature pairs,
with low-rank weights.  The sum of squares identity
``sum_{i<j} <v_i, v_j> x_i x_j = (|sum_i v_i x_i|^2 - sum_i |v_i x_i|^2) / 2``
makes the cost linear in the number of features, so whole texts are scored in
one pass.  Structure statistics tell prose from tables, shouting, symbol noise
and stuttering; hashed words catch vocabulary; metadata is the stored length.

The fit sees a bounded sample (``SAMPLE_PER_CLASS`` labelled documents of each
class).  Scoring is a map over the documents with the weights broadcast.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from larkspur.llm.arrays import gather_spans, segment_sums, text_chunks, words_of
from larkspur.llm.tables import held_out, label_share, labelled_sample, read_table

WORD_ROWS, RANK = 1 << 15, 6
SAMPLE_PER_CLASS = 2000
THRESHOLD = 0.7
STATISTICS = ["upper", "digit", "symbol", "bar", "not_ascii", "blank", "line_ends", "log_words",
              "word_length", "symbol_end", "repeats_last", "distinct", "commonest", "log_chars"]


def _sigmoid(x):
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


_KINDS = np.zeros((256, 7), np.float32)
for _byte in range(256):
    _char = chr(_byte) if _byte < 128 else "x"
    _KINDS[_byte] = [_char.isupper(), _char.isdigit(), not (_char.isalnum() or _char.isspace()),
                     _char in "|\t", 128 <= _byte < 192, _char == " ", _char == "\n"]


@dataclass
class Features:
    """Sparse word features (``rows``, ``values``; text i has bounds[i] to
    bounds[i+1]) and dense statistics of a run of texts."""

    rows: np.ndarray
    values: np.ndarray
    bounds: np.ndarray
    dense: np.ndarray


def features_of(data: np.ndarray, bounds: np.ndarray) -> Features:
    words = words_of(data, bounds)
    count, size = words.counts, np.diff(bounds)
    n, chars = np.maximum(count, 1), np.maximum(size, 1)
    text = np.repeat(np.arange(len(count)), count)
    keys, times = np.unique(text * WORD_ROWS + (words.hashes % np.uint64(WORD_ROWS)).astype(np.int64),
                            return_counts=True)
    owner = keys // WORD_ROWS
    at = np.searchsorted(owner, np.arange(len(count) + 1))
    dense = np.empty((len(count), len(STATISTICS)), np.float32)
    for kind in range(7):
        dense[:, kind] = segment_sums(_KINDS[data, kind], bounds) / chars
    again = np.zeros(len(text), np.float32)
    again[1:] = (words.hashes[1:] == words.hashes[:-1]) & (text[1:] == text[:-1])
    ends = _KINDS[data[words.starts + words.lengths - 1], 2]
    most = np.zeros(len(count))
    most[count > 0] = np.maximum.reduceat(times, at[:-1][count > 0]) if len(times) else 0
    for place, values in enumerate([np.log1p(count), segment_sums(words.lengths, words.bounds) / n / 10,
                                    segment_sums(ends, words.bounds) / n,
                                    segment_sums(again, words.bounds) / n, np.diff(at) / n, most / n], 7):
        dense[:, place] = values
    # The stored length counts code points: bytes that don't continue one.
    dense[:, 13] = np.log1p(size * (1 - dense[:, 4]))
    return Features(keys % WORD_ROWS, (times / np.sqrt(n)[owner]).astype(np.float32), at, dense)


@dataclass
class QualityModel:
    """Weights of the machine.  Statistics follow the word rows."""

    bias: float
    linear: np.ndarray
    factors: np.ndarray
    mean: np.ndarray
    spread: np.ndarray

    def parts(self, f: Features) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Logit, summed factors and standardised statistics of every text."""
        dense = np.clip((f.dense - self.mean) / self.spread, -5, 5).astype(np.float32)
        v = self.factors[f.rows] * f.values[:, None]
        own = self.factors[WORD_ROWS:]
        total = segment_sums(v, f.bounds) + dense @ own
        squares = segment_sums((v * v).sum(axis=1), f.bounds) + (dense * dense) @ (own * own).sum(axis=1)
        logit = (self.bias + segment_sums(self.linear[f.rows] * f.values, f.bounds)
                 + dense @ self.linear[WORD_ROWS:] + ((total * total).sum(axis=1) - squares) / 2)
        return logit, total, dense

    def score(self, column: pa.Array) -> np.ndarray:
        """Probability of good quality for every text of a string column."""
        out = np.empty(len(column))
        for start, data, bounds in text_chunks(column):
            out[start:start + len(bounds) - 1] = _sigmoid(self.parts(features_of(data, bounds))[0])
        return out


def fit_quality(examples: list[tuple[str, int]], share: float | None = None, passes: int = 12,
                rate: float = 0.02, seed: int = 7) -> QualityModel:
    """Fit by Adagrad on labelled texts; ``share`` is the share of class 1
    among all labels, to which the probabilities are shifted.  Without both
    classes the model returns the one there is (0.5 without any example)."""
    rng = np.random.default_rng(seed)
    size = WORD_ROWS + len(STATISTICS)
    labels = np.array([label for _, label in examples], dtype=np.float32)
    model = QualityModel(0.0, np.zeros(size, np.float32),
                         (rng.normal(size=(size, RANK)) * 0.02).astype(np.float32),
                         np.zeros(len(STATISTICS)), np.ones(len(STATISTICS)))
    if len(set(labels.tolist())) < 2:
        model.factors[:] = 0
        model.bias = 0.0 if not len(labels) else (4.0 if labels[0] else -4.0)
        return model
    column = pa.array([text for text, _ in examples], pa.large_string())
    parts = [features_of(data, bounds) for _, data, bounds in text_chunks(column)]
    sizes = np.concatenate([np.diff(part.bounds) for part in parts])
    full = Features(np.concatenate([part.rows for part in parts]), np.concatenate([part.values for part in parts]),
                    np.concatenate([[0], np.cumsum(sizes)]), np.concatenate([part.dense for part in parts]))
    model.mean, model.spread = full.dense.mean(axis=0), full.dense.std(axis=0) + 1e-3
    seen_linear, seen_factors = np.full(size, 1e-3, np.float32), np.full((size, RANK), 1e-3, np.float32)
    for _ in range(passes):
        for batch in np.array_split(rng.permutation(len(labels)), -(-len(labels) // 64)):
            spans, _ = gather_spans(full.bounds[batch], np.diff(full.bounds)[batch])
            at = np.concatenate([[0], np.cumsum(np.diff(full.bounds)[batch])])
            part = Features(full.rows[spans], full.values[spans], at, full.dense[batch])
            logit, total, dense = model.parts(part)
            off = ((_sigmoid(logit) - labels[batch]) / len(batch)).astype(np.float32)
            model.bias -= rate * 5 * float(off.sum())
            each = np.repeat(off, np.diff(at)) * part.values
            rows, where = np.unique(part.rows, return_inverse=True)
            slope = np.empty((len(rows), RANK + 1))
            v = model.factors[part.rows]
            terms = np.repeat(total, np.diff(at), axis=0) - v * part.values[:, None]
            for k in range(RANK):
                slope[:, k] = np.bincount(where, each * terms[:, k], len(rows))
            slope[:, RANK] = np.bincount(where, each, len(rows))
            own = model.factors[WORD_ROWS:]
            d_own = (dense * off[:, None]).T @ total - own * ((dense * dense).T @ off)[:, None]
            rows = np.concatenate([rows, np.arange(WORD_ROWS, size)])
            slope = np.concatenate([slope, np.column_stack([d_own, dense.T @ off])])
            slope[:, :RANK] += 1e-4 * model.factors[rows]
            slope[:, RANK] += 1e-4 * model.linear[rows]
            seen_factors[rows] += slope[:, :RANK] ** 2
            seen_linear[rows] += slope[:, RANK] ** 2
            model.factors[rows] -= rate * slope[:, :RANK] / np.sqrt(seen_factors[rows])
            model.linear[rows] -= rate * slope[:, RANK] / np.sqrt(seen_linear[rows])
    if share is not None and 0 < share < 1:
        drawn = labels.mean()
        model.bias += float(np.log(share / (1 - share)) - np.log(drawn / (1 - drawn)))
    return model


def quality_score(spark: SparkSession, model: QualityModel, text: Column) -> Column:
    """The model's score (0 to 1) of a text column.  Null and empty texts are scored by their statistics, all zero."""
    shared = spark.sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(shared.value.score(texts))

    return score(text.cast("string"))


def score_quality(documents: DataFrame, model: QualityModel) -> DataFrame:
    """doc_id, score and predicted (1 if the score is at least 0.7) for every
    row.  Repeated rows are scored alike; other columns are not read."""
    score = quality_score(documents.sparkSession, model, F.col("text"))
    return documents.select(F.col("doc_id").cast("long"), score.alias("score")).withColumn(
        "predicted", (F.col("score") >= THRESHOLD).cast("int"))


def fit_from_tables(spark: SparkSession, documents: DataFrame, base_dir: str) -> QualityModel:
    """Fit on the bounded sample of labelled documents in ``base_dir``."""
    labels = read_table(spark, base_dir, "labels")
    return fit_quality(labelled_sample(documents, labels, "quality", SAMPLE_PER_CLASS),
                       label_share(labels, "quality"))


def document_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quality of every document, with the held-out quarter marked."""
    documents = read_table(spark, base_dir, "documents")
    scored = score_quality(documents, fit_from_tables(spark, documents, base_dir))
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", "predicted")
