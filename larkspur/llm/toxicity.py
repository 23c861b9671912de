"""Toxicity scores from a small bidirectional gated recurrent network with
attention pooling, trained and run in NumPy.

Every text is cut into overlapping windows of words that together cover all
of it.  A word enters the network as a learned vector of the whole word next
to the mean of learned vectors of its character four-grams, so inflected or
unseen forms of an insult still resemble the known ones.  Both directions of
the recurrent layer are pooled by attention into one logit per window, and a
document is as toxic as its most toxic window.

Training sees a bounded, documented sample (``SAMPLE_PER_CLASS`` documents of
each class).  Only whole documents are labelled, so each pass first finds the
highest-scoring window of every document and then fits those windows.
Scoring is a map over the documents: no shuffle, one model broadcast.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from larkspur.llm.arrays import Words, gather_spans, mix64, text_chunks, words_of
from larkspur.llm.tables import held_out, label_share, labelled_sample, read_table

WINDOW, STRIDE = 32, 24
HIDDEN, WIDTH, POOL = 8, 6, 8
WORD_ROWS, CHAR_ROWS = 1 << 15, 1 << 13
SAMPLE_PER_CLASS = 1000
THRESHOLD = 0.3
BATCH = 2048


def _squash(x: np.ndarray) -> np.ndarray:
    """Softsign, the network's cheap stand-in for tanh."""
    return x / (1 + np.abs(x))


def _sigmoid(x):
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


@dataclass
class WordTable:
    """Distinct words of a run of texts: embedding rows of the words and of
    their character four-grams, and each occurrence's distinct word."""

    word_rows: np.ndarray
    char_rows: np.ndarray
    char_starts: np.ndarray
    char_counts: np.ndarray
    occurrence: np.ndarray


def word_table(data: np.ndarray, words: Words) -> WordTable:
    hashes, first, occurrence = np.unique(words.hashes, return_index=True, return_inverse=True)
    starts, lengths = words.starts[first], words.lengths[first]
    at, offsets = gather_spans(starts, lengths)
    letters = data[at].astype(np.uint64)
    letters = np.where((letters >= 65) & (letters <= 90), letters + np.uint64(32), letters)
    # Four bytes from each position, with a mark before the word and none after it.
    left = np.roll(letters, 1)
    left[offsets] = 1
    to_end = np.repeat(offsets + lengths, lengths) - np.arange(len(at))
    grams = left + (letters << np.uint64(8))
    for step, shift in ((1, 16), (2, 24)):
        grams += np.where(to_end > step, np.roll(letters, -step), 0).astype(np.uint64) << np.uint64(shift)
    return WordTable((hashes % np.uint64(WORD_ROWS)).astype(np.int64),
                     (mix64(grams) % np.uint64(CHAR_ROWS)).astype(np.int64),
                     offsets, lengths, occurrence.reshape(-1))


def windows_of(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First word, number of words and text of every window.  Windows start
    every STRIDE words until one reaches the end; an empty text has one."""
    per_text = 1 + np.maximum(0, -(-(counts - WINDOW) // STRIDE))
    text = np.repeat(np.arange(len(counts)), per_text)
    nth = np.arange(len(text)) - np.repeat(np.cumsum(per_text) - per_text, per_text)
    base = np.cumsum(counts) - counts
    return base[text] + nth * STRIDE, np.minimum(WINDOW, counts[text] - nth * STRIDE), text


@dataclass
class ToxicityModel:
    """Weights of the network; ``scale`` and ``shift`` calibrate a document's
    highest window logit."""

    weights: dict[str, np.ndarray]
    scale: float = 1.0
    shift: float = 0.0
    _moments: dict = field(default_factory=dict, repr=False)

    @classmethod
    def start(cls, seed: int = 7) -> ToxicityModel:
        rng = np.random.default_rng(seed)
        draw = lambda *shape: (rng.normal(size=shape) / np.sqrt(shape[0])).astype(np.float32)
        weights = {"word": draw(WORD_ROWS, WIDTH), "char": draw(CHAR_ROWS, WIDTH)}
        for way in ("ahead", "back"):
            weights |= {f"{way}_in": draw(2 * WIDTH, 3 * HIDDEN),
                        f"{way}_bias": np.zeros(3 * HIDDEN, np.float32),
                        f"{way}_loop": draw(HIDDEN, 3 * HIDDEN) * np.float32(0.5)}
        weights |= {"pool": draw(2 * HIDDEN, POOL), "look": draw(POOL) * np.float32(3),
                    "out": draw(2 * HIDDEN), "out_bias": np.zeros(1, np.float32)}
        return cls(weights)

    def inputs(self, table: WordTable) -> np.ndarray:
        """Input vector of every distinct word."""
        out = np.empty((len(table.word_rows), 2 * WIDTH), np.float32)
        out[:, :WIDTH] = self.weights["word"][table.word_rows]
        if len(out):
            out[:, WIDTH:] = np.add.reduceat(self.weights["char"][table.char_rows], table.char_starts,
                                             axis=0) / table.char_counts[:, None]
        return out

    def _run(self, way: str, gates: np.ndarray, there: np.ndarray, keep: list | None) -> np.ndarray:
        """States of one direction; ``gates`` holds the input part, time first."""
        loop = self.weights[f"{way}_loop"]
        steps, rows = gates.shape[:2]
        states = np.zeros((steps, rows, HIDDEN), np.float32)
        h = np.zeros((rows, HIDDEN), np.float32)
        for t in range(steps) if way == "ahead" else range(steps - 1, -1, -1):
            g, own = gates[t], h @ loop
            s = _squash(g[:, :2 * HIDDEN] + own[:, :2 * HIDDEN])
            zr = np.float32(0.5) * s + np.float32(0.5)
            z, r = zr[:, :HIDDEN], zr[:, HIDDEN:]
            n = _squash(g[:, 2 * HIDDEN:] + r * own[:, 2 * HIDDEN:])
            z = z * there[t]
            if keep is not None:
                keep.append((t, h, own, s, z, r, n))
            h = h + z * (n - h)
            states[t] = h
        return states

    def gates(self, inputs: np.ndarray) -> dict[str, np.ndarray]:
        """What every distinct word adds to the gates of each direction."""
        return {way: inputs @ self.weights[f"{way}_in"] + self.weights[f"{way}_bias"]
                for way in ("ahead", "back")}

    def logits(self, gates: dict[str, np.ndarray], at: np.ndarray, there: np.ndarray,
               keep: dict | None = None) -> np.ndarray:
        """Logit of every window.  ``at`` (time, window) points to rows of
        ``gates``; ``there`` is 0 where a window has no word."""
        w, both = self.weights, []
        for way, own in gates.items():
            trail = None if keep is None else keep.setdefault(way, [])
            both.append(self._run(way, own[at], there, trail))
        states = np.concatenate(both, axis=2)
        seen = _squash(states @ w["pool"])
        look = seen @ w["look"] - 30 * (1 - there[:, :, 0])
        share = np.exp(look - look.max(axis=0))
        share /= share.sum(axis=0)
        pooled = np.einsum("tb,tbh->bh", share, states)
        if keep is not None:
            keep |= {"states": states, "seen": seen, "share": share, "pooled": pooled}
        return pooled @ w["out"] + w["out_bias"][0]

    def window_logits(self, inputs: np.ndarray, occurrence: np.ndarray, first: np.ndarray,
                      size: np.ndarray) -> np.ndarray:
        out, gates = np.empty(len(first), np.float32), self.gates(inputs)
        for b in range(0, len(first), BATCH):
            at, there = _steps(occurrence, first[b:b + BATCH], size[b:b + BATCH])
            out[b:b + BATCH] = self.logits(gates, at, there)
        return out

    def score(self, column: pa.Array) -> np.ndarray:
        """Probability of toxicity for every text of a string column."""
        out = np.empty(len(column))
        for start, data, bounds in text_chunks(column):
            words = words_of(data, bounds)
            table = word_table(data, words)
            first, size, text = windows_of(words.counts)
            logits = self.window_logits(_or_blank(self.inputs(table)), table.occurrence, first, size)
            top = np.maximum.reduceat(logits, np.searchsorted(text, np.arange(len(bounds) - 1)))
            out[start:start + len(top)] = _sigmoid(self.scale * top.astype(float) + self.shift)
        return out

    def _learn(self, table: WordTable, words: np.ndarray, at: np.ndarray, there: np.ndarray,
               labels: np.ndarray, weight: np.ndarray, rate: float) -> None:
        """One Adam step on a batch; ``words`` are the distinct words ``at`` points to."""
        w, keep = self.weights, {}
        spans, offsets = gather_spans(table.char_starts[words], table.char_counts[words])
        part = WordTable(table.word_rows[words], table.char_rows[spans], offsets,
                         table.char_counts[words], at)
        inputs = _or_blank(self.inputs(part))
        off = ((_sigmoid(self.logits(self.gates(inputs), at, there, keep)) - labels) * weight / len(labels)
               ).astype(np.float32)
        grads = {"out": off @ keep["pooled"], "out_bias": np.array([off.sum()], np.float32)}
        states, share, seen = keep["states"], keep["share"], keep["seen"]
        d_pooled = off[:, None] * w["out"]
        d_share = np.einsum("bh,tbh->tb", d_pooled, states)
        d_look = share * (d_share - (share * d_share).sum(axis=0))
        grads["look"] = np.einsum("tb,tbp->p", d_look, seen)
        d_seen = d_look[:, :, None] * w["look"] * (1 - np.abs(seen)) ** 2
        grads["pool"] = np.einsum("tbh,tbp->hp", states, d_seen)
        d_states = share[:, :, None] * d_pooled + d_seen @ w["pool"].T
        d_inputs = np.zeros_like(inputs)
        for way, cols in (("ahead", slice(0, HIDDEN)), ("back", slice(HIDDEN, None))):
            loop, d_gates = w[f"{way}_loop"], np.zeros((*at.shape, 3 * HIDDEN), np.float32)
            d_loop, d_h = np.zeros_like(loop), np.zeros((at.shape[1], HIDDEN), np.float32)
            for t, h, own, s, z, r, n in reversed(keep[way]):
                d = d_states[t][:, cols] + d_h
                d_n = d * z * (1 - np.abs(n)) ** 2
                d_s = np.concatenate([d * (n - h) * there[t], d_n * own[:, 2 * HIDDEN:]], axis=1)
                d_s *= np.float32(0.5) * (1 - np.abs(s)) ** 2
                d_gates[t] = np.concatenate([d_s, d_n], axis=1)
                d_own = np.concatenate([d_s, d_n * r], axis=1)
                d_loop += h.T @ d_own
                d_h = d * (1 - z) + d_own @ loop.T
            per_word = np.zeros((len(inputs), 3 * HIDDEN), np.float32)
            np.add.at(per_word, at.reshape(-1), d_gates.reshape(-1, 3 * HIDDEN))
            grads |= {f"{way}_in": inputs.T @ per_word, f"{way}_bias": per_word.sum(axis=0),
                      f"{way}_loop": d_loop}
            d_inputs += per_word @ w[f"{way}_in"].T
        for name, g in grads.items():
            self._adam(name, slice(None), g, rate)
        if len(words):
            self._rows("word", part.word_rows, d_inputs[:, :WIDTH], rate)
            spread = (d_inputs[:, WIDTH:] / part.char_counts[:, None]).repeat(part.char_counts, axis=0)
            self._rows("char", part.char_rows, spread, rate)

    def _rows(self, name: str, rows: np.ndarray, g: np.ndarray, rate: float) -> None:
        touched, where = np.unique(rows, return_inverse=True)
        total = np.zeros((len(touched), WIDTH), np.float32)
        np.add.at(total, where.reshape(-1), g)
        self._adam(name, touched, total, rate)

    def _adam(self, name: str, rows, g: np.ndarray, rate: float) -> None:
        mean, square = self._moments.setdefault(
            name, (np.zeros_like(self.weights[name]), np.zeros_like(self.weights[name])))
        mean[rows] = 0.9 * mean[rows] + 0.1 * g
        square[rows] = 0.99 * square[rows] + 0.01 * g * g
        self.weights[name][rows] -= rate * mean[rows] / (np.sqrt(square[rows]) + 1e-6)


def _or_blank(inputs: np.ndarray) -> np.ndarray:
    """At least one row, so that windows without words have one to point to."""
    return inputs if len(inputs) else np.zeros((1, 2 * WIDTH), np.float32)


def _steps(occurrence: np.ndarray, first: np.ndarray, size: np.ndarray
           ) -> tuple[np.ndarray, np.ndarray]:
    """Distinct word at every (time, window), and 1 where there is a word."""
    step = np.arange(WINDOW)[:, None]
    there = step < size
    at = np.where(there, first + step, 0)
    at = occurrence[at] if len(occurrence) else np.zeros_like(at)
    return np.where(there, at, 0), there[:, :, None].astype(np.float32)


def _log_odds(rows: np.ndarray, in_ones: np.ndarray, in_zeros: np.ndarray, labels: np.ndarray,
              size: int) -> np.ndarray:
    """Smoothed log-odds of class 1 for every embedding row, from the number
    of documents of each class that hold each item."""
    ones = np.bincount(rows, in_ones, size)
    zeros = np.bincount(rows, in_zeros, size)
    share = np.log((ones + 0.5) / (labels.sum() + 1)) - np.log((zeros + 0.5) / ((1 - labels).sum() + 1))
    return share * np.minimum(1, (ones + zeros) / 8)


def fit_toxicity(examples: list[tuple[str, int]], share: float | None = None, passes: int = 5,
                 rate: float = 0.01, seed: int = 7) -> ToxicityModel:
    """Fit the network on labelled texts; ``share`` is the share of class 1
    among all labels, to which the probabilities are shifted.  Without both
    classes the model returns the one there is (0.5 without any example)."""
    model = ToxicityModel.start(seed)
    labels = np.array([label for _, label in examples], dtype=float)
    if len(set(labels.tolist())) < 2:
        model.scale, model.shift = 0.0, 0.0 if not len(labels) else (4.0 if labels[0] else -4.0)
        return model
    # The sample is bounded, so it is one run of texts.
    column = pa.array([text for text, _ in examples], pa.large_string())
    _, data, bounds = next(text_chunks(column, limit=1 << 62))
    words = words_of(data, bounds)
    table = word_table(data, words)
    first, size, text = windows_of(words.counts)
    # The first coordinate of each embedding starts from how the row leans.
    owner = np.repeat(np.arange(len(labels)), words.counts)
    held = np.unique(owner * len(table.word_rows) + table.occurrence)
    held, toxic = held % len(table.word_rows), labels[held // len(table.word_rows)] == 1
    ones = np.bincount(held[toxic], minlength=len(table.word_rows))
    zeros = np.bincount(held[~toxic], minlength=len(table.word_rows))
    model.weights["word"][:, 0] = _log_odds(table.word_rows, ones, zeros, labels, WORD_ROWS)
    model.weights["char"][:, 0] = _log_odds(
        table.char_rows, ones.repeat(table.char_counts), zeros.repeat(table.char_counts), labels, CHAR_ROWS)
    rng = np.random.default_rng(seed)
    first_window = np.searchsorted(text, np.arange(len(labels)))
    weight = np.where(labels == 1, 0.5 / labels.mean(), 0.5 / (1 - labels.mean()))
    lean = np.zeros(len(table.word_rows) + 1, np.float32)
    lean[:-1] = model.weights["word"][table.word_rows, 0] + model.inputs(table)[:, WIDTH]
    for nth in range(passes):
        if nth:
            logits = model.window_logits(_or_blank(model.inputs(table)), table.occurrence, first, size)
        else:  # an untrained network can't rank windows: take the word that leans most
            at = np.minimum(first[:, None] + np.arange(WINDOW), len(table.occurrence) - 1)
            inside = np.arange(WINDOW) < size[:, None]
            logits = np.where(inside, lean[table.occurrence[at]], -9).max(axis=1)
        order = np.lexsort((-logits, text))
        best = order[first_window]
        for _ in range(4):
            for batch in np.array_split(rng.permutation(len(labels)), -(-len(labels) // 128)):
                at, there = _steps(table.occurrence, first[best[batch]], size[best[batch]])
                used, where = np.unique(at, return_inverse=True)
                model._learn(table, used, where.reshape(at.shape), there, labels[batch],
                             weight[batch], rate / (1 + nth / 3))
    logits = model.window_logits(_or_blank(model.inputs(table)), table.occurrence, first, size)
    model.scale, model.shift = _calibrate(np.maximum.reduceat(logits, first_window).astype(float), labels)
    if share is not None and 0 < share < 1:
        drawn = labels.mean()
        model.shift += float(np.log(share / (1 - share)) - np.log(drawn / (1 - drawn)))
    model._moments.clear()
    return model


def _calibrate(logits: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Slope and shift of a logistic fit, kept moderate by a small penalty."""
    spread = logits.std() or 1.0
    x = np.stack([(logits - logits.mean()) / spread, np.ones(len(logits))], axis=1)
    beta, penalty = np.array([1.0, 0.0]), np.diag([0.05, 0.001]) * len(logits) ** 0.5
    for _ in range(30):
        p = _sigmoid(x @ beta)
        slope = x.T @ (p - labels) + penalty @ beta
        beta -= np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + penalty, slope)
    scale = max(beta[0], 0.1) / spread
    return scale, beta[1] - scale * logits.mean()


def toxicity_score(spark: SparkSession, model: ToxicityModel, text: Column) -> Column:
    """The model's score (0 to 1) of a text column.  Null and empty texts get the score of a window without words."""
    shared = spark.sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(shared.value.score(texts))

    return score(text.cast("string"))


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """doc_id, score and predicted (1 if the score is at least 0.3) for every
    row.  Repeated rows are scored alike; other columns are not read."""
    score = toxicity_score(documents.sparkSession, model, F.col("text"))
    return documents.select(F.col("doc_id").cast("long"), score.alias("score")).withColumn(
        "predicted", (F.col("score") >= THRESHOLD).cast("int"))


def fit_from_tables(spark: SparkSession, documents: DataFrame, base_dir: str) -> ToxicityModel:
    """Fit on the bounded sample of labelled documents in ``base_dir``."""
    labels = read_table(spark, base_dir, "labels")
    return fit_toxicity(labelled_sample(documents, labels, "toxic", SAMPLE_PER_CLASS),
                        label_share(labels, "toxic"))


def document_toxicity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Toxicity of every document, with the held-out quarter marked."""
    documents = read_table(spark, base_dir, "documents")
    scored = score_toxicity(documents, fit_from_tables(spark, documents, base_dir))
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", "predicted")
