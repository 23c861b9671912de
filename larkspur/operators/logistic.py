"""Logistic regression by fixed-step, full-batch gradient ascent.

Starting from ``w = 0`` each iteration computes the log-likelihood gradient
over the training rows, minus an optional L2 term that also covers the
intercept,

    g = sum_i x_i (y_i - sigmoid(x_i . w)) - lambda * w,

takes the step ``w <- w + rate * g`` and stops once ``mean(|g|) < tol`` (the
stopping step is kept) or after ``max_iter`` iterations.  Features are not
scaled, so the gradient is a sum, not a mean, and a safe rate shrinks as the
table grows.

Many runs (several rates or penalties) advance together: every pass computes
each active run's gradient and, when a trace is asked for, the train and test
accuracy of each run's current weights; finished runs drop out.

Two engines run the same iteration:

``blocks`` (default)
    The design matrix is cached once as NumPy blocks of a bounded number of
    rows.  Each iteration is a single Spark job: every task adds up its blocks' partial
    gradients and correct counts (two matrix products), the partial sums are
    combined with a tree reduce, and the driver takes the step.  This is the
    pattern of Spark's own iterative learners (cached instance blocks plus one
    tree aggregation per step); it keeps a thousand sequential steps to about
    one short job each.  Lost cached blocks are rebuilt from the lineage.
``aggregate``
    One Spark aggregation per iteration over the cached design matrix, the
    weights travelling as a one-row broadcast table; the driver takes the
    step.  Slower per iteration, useful as an independent check.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from itertools import islice

import numpy as np
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DEFAULT_TOL = 1e-2
DEFAULT_MAX_ITER = 1000
BLOCK_ROWS = 8192


def stable_sigmoid(z: Column) -> Column:
    """1 / (1 + e^-z) without overflow: large |z| gives 0 or 1, never NaN."""
    return F.when(z >= 0, 1.0 / (1.0 + F.exp(-z))).otherwise(F.exp(z) / (1.0 + F.exp(z)))


def array_score(features: Column, w) -> Column:
    """``features . w`` for an ``array<double>`` column."""
    weights = F.array(*[F.lit(float(v)) for v in w])
    return F.aggregate(F.zip_with(features, weights, lambda a, b: a * b), F.lit(0.0),
                       lambda acc, v: acc + v)


def wide_design(design: DataFrame, width: int) -> DataFrame:
    """The design matrix with one double column per feature (``x0`` .. ), for
    the gradient passes; ``x0`` is the intercept column of ones."""
    return design.select("split", "row_id", "label",
                         *[F.col("features")[j].alias(f"x{j}") for j in range(width)])


@dataclass
class Run:
    """One gradient-ascent run and its history."""

    rate: float
    lam: float = 0.0
    weights: np.ndarray | None = None
    iterations: int = 0
    done: bool = False
    trace: list = field(default_factory=list)
    final_accuracy: dict = field(default_factory=dict)


def _pass(data: DataFrame, width: int, entries: list[tuple[int, np.ndarray, bool, bool]],
          train_split: str, splits: list[str]) -> dict:
    """One aggregation: for each ``(run, w, need_grad, need_acc)`` the gradient
    of the log-likelihood over training rows and/or the count of correct
    predictions per split.

    The weights arrive as a one-row broadcast table rather than as literals,
    so every pass generates the same code and Spark reuses its compiled form;
    only that row changes between iterations."""
    spark = data.sparkSession
    xs = [F.col(f"x{j}") for j in range(width)]
    y = F.col("label")
    is_train = F.col("split") == train_split
    weights = spark.createDataFrame(
        [tuple([float(v) for v in w] for _, w, _, _ in entries)],
        ", ".join(f"_w{k} array<double>" for k in range(len(entries))))
    joined = data.crossJoin(F.broadcast(weights))
    projected = [F.col("split"), y] + xs
    for k, _ in enumerate(entries):
        wk = F.col(f"_w{k}")
        z = xs[0] * wk[0]
        for j in range(1, width):
            z = z + xs[j] * wk[j]
        projected.append(z.alias(f"_z{k}"))
    scored = joined.select(*projected)
    aggs = []
    for k, (run_id, _, need_grad, need_acc) in enumerate(entries):
        z = F.col(f"_z{k}")
        if need_grad:
            r = F.when(is_train, y - stable_sigmoid(z)).otherwise(F.lit(0.0))
            aggs += [F.sum(xs[j] * r).alias(f"_g{run_id}_{j}") for j in range(width)]
        if need_acc:
            correct = (z >= 0) == (y == 1)
            aggs += [F.count_if((F.col("split") == s) & correct).alias(f"_a{run_id}_{s}")
                     for s in splits]
    aggs += [F.count_if(F.col("split") == s).alias(f"_n_{s}") for s in splits]
    return scored.agg(*aggs).first().asDict()


def _aggregate_engine(data: DataFrame, width: int, runs: list[Run], tol: float,
                      max_iter: int, trace: bool, final_accuracy: bool, train_split: str,
                      splits: tuple[str, ...]) -> list[Run]:
    data = wide_design(data, width)
    cached = data.persist(StorageLevel.MEMORY_AND_DISK)
    splits = list(splits)
    for r in runs:
        r.weights = np.zeros(width) if r.weights is None else np.asarray(r.weights, dtype=float)
    pending: dict[int, int] = {}  # run -> iteration whose accuracy is still due
    try:
        while True:
            entries = []
            for i, r in enumerate(runs):
                need_grad = not r.done
                need_acc = i in pending
                if need_grad or need_acc:
                    entries.append((i, r.weights.copy(), need_grad, need_acc))
            if not entries:
                break
            out = _pass(cached, width, entries, train_split, splits)
            totals = {s: out[f"_n_{s}"] for s in splits}
            for i, w, need_grad, need_acc in entries:
                r = runs[i]
                if need_acc:
                    it = pending.pop(i)
                    acc = {s: (out[f"_a{i}_{s}"] / totals[s] if totals[s] else None) for s in splits}
                    if trace:
                        r.trace += [(it, s, acc[s]) for s in splits]
                    if r.done:
                        r.final_accuracy = acc
                if need_grad:
                    g = np.array([out[f"_g{i}_{j}"] for j in range(width)]) - r.lam * w
                    r.weights = w + r.rate * g
                    r.iterations += 1
                    if np.mean(np.abs(g)) < tol or r.iterations >= max_iter:
                        r.done = True
                    if trace or (final_accuracy and r.done):
                        pending[i] = r.iterations
    finally:
        cached.unpersist()
    return runs


def _design_blocks(rows, width: int, splits: list[str]):
    """NumPy blocks of at most ``BLOCK_ROWS`` rows of one split: the split's
    number, features and labels."""
    rows = iter(rows)
    while chunk := list(islice(rows, BLOCK_ROWS)):
        for k, split in enumerate(splits):
            own = [r for r in chunk if r["split"] == split]
            if own:
                yield (k, np.array([r["features"] for r in own], dtype=np.float64).reshape(-1, width),
                       np.array([r["label"] for r in own], dtype=np.float64))


def _block_pass(block, W: np.ndarray, need_grad: np.ndarray, need_acc: np.ndarray,
                train: int, n_splits: int) -> np.ndarray:
    """Partial sums of one block: gradients (width x runs), correct counts
    (splits x runs) and rows per split, flattened."""
    k, X, y = block
    Z = X @ W.T
    G = np.zeros((X.shape[1], W.shape[0]))
    if k == train and need_grad.any():
        Zt = Z[:, need_grad]
        e = np.exp(-np.abs(Zt))
        P = np.where(Zt >= 0, 1.0, e) / (1.0 + e)
        G[:, need_grad] = X.T @ (y[:, None] - P)
    counts = np.zeros((n_splits, W.shape[0]))
    if need_acc.any():
        counts[k, need_acc] = ((Z[:, need_acc] >= 0) == (y[:, None] == 1)).sum(axis=0)
    sizes = np.zeros(n_splits)
    sizes[k] = len(y)
    return np.concatenate([G.ravel(), counts.ravel(), sizes])


def _block_engine(data: DataFrame, width: int, runs: list[Run], tol: float, max_iter: int,
                  trace: bool, final_accuracy: bool, train_split: str,
                  splits: tuple[str, ...]) -> list[Run]:
    splits = list(dict.fromkeys([*splits, train_split]))
    train, n_runs, n_splits = splits.index(train_split), len(runs), len(splits)

    def blocks_of(rows: DataFrame):
        return (rows.select("split", "features", "label").rdd
                .mapPartitions(lambda part: _design_blocks(part, width, splits))
                .persist(StorageLevel.MEMORY_AND_DISK))

    # Gradients need the training rows only; the others are read when an
    # accuracy is due.
    train_blocks = blocks_of(data.where(F.col("split") == train_split))
    other_blocks = blocks_of(data.where(F.col("split") != train_split))
    all_blocks = data.sparkSession.sparkContext.union([train_blocks, other_blocks])
    nothing = np.zeros((width + n_splits) * n_runs + n_splits)
    W = np.array([np.zeros(width) if r.weights is None else np.asarray(r.weights, dtype=float)
                  for r in runs])
    rates = np.array([r.rate for r in runs])
    lams = np.array([r.lam for r in runs])
    active = np.ones(n_runs, dtype=bool)
    due = np.zeros(n_runs, dtype=np.int64)  # iteration whose accuracy is still due
    # With few partitions the driver adds the partial sums itself; with many,
    # a two-level tree reduce keeps that work off the driver.
    depth = 2 if all_blocks.getNumPartitions() > 32 else 1
    try:
        while active.any() or due.any():
            Wk, grad_k, acc_k = W.copy(), active.copy(), due > 0
            blocks = all_blocks if acc_k.any() else train_blocks
            total = blocks.treeAggregate(
                nothing, lambda so_far, b: so_far + _block_pass(b, Wk, grad_k, acc_k, train, n_splits),
                lambda a, b: a + b, depth=depth)
            G = total[: width * n_runs].reshape(width, n_runs)
            counts = total[width * n_runs: (width + len(splits)) * n_runs].reshape(len(splits), n_runs)
            sizes = total[(width + len(splits)) * n_runs:]
            for i in np.nonzero(acc_k)[0]:
                acc = {s: (counts[k, i] / sizes[k] if sizes[k] else None)
                       for k, s in enumerate(splits)}
                if trace:
                    runs[i].trace += [(int(due[i]), s, acc[s]) for s in splits]
                if not active[i]:
                    runs[i].final_accuracy = acc
                due[i] = 0
            for i in np.nonzero(grad_k)[0]:
                g = G[:, i] - lams[i] * Wk[i]
                W[i] = Wk[i] + rates[i] * g
                runs[i].iterations += 1
                if np.mean(np.abs(g)) < tol or runs[i].iterations >= max_iter:
                    active[i] = False
                    runs[i].done = True
                if trace or (final_accuracy and not active[i]):
                    due[i] = runs[i].iterations
    finally:
        train_blocks.unpersist()
        other_blocks.unpersist()
    for i, r in enumerate(runs):
        r.weights = W[i]
    return runs


def gradient_ascent(data: DataFrame, width: int, runs: list[Run], tol: float = DEFAULT_TOL,
                    max_iter: int = DEFAULT_MAX_ITER, trace: bool = False,
                    final_accuracy: bool = False, train_split: str = "train",
                    splits: tuple[str, ...] = ("train", "test"),
                    engine: str = "blocks") -> list[Run]:
    """Advance every run to its stop in shared passes over ``data``.

    ``data`` is a design matrix ``(split, row_id, features, label)``, where
    ``features`` holds ``width`` values.  With ``trace`` each run records
    ``(iteration, split, accuracy)`` for the weights after every step; with
    ``final_accuracy`` it keeps those of its final weights."""
    engines = {"blocks": _block_engine, "aggregate": _aggregate_engine}
    if engine not in engines:
        raise ValueError(f"engine must be one of {sorted(engines)}")
    return engines[engine](data, width, runs, tol, max_iter, trace, final_accuracy,
                           train_split, tuple(splits))


def weights_frame(spark, run: Run) -> DataFrame:
    """``(feature_index, weight, iterations)`` of a finished run."""
    rows = [(j, float(v), run.iterations) for j, v in enumerate(run.weights)]
    return spark.createDataFrame(rows, "feature_index int, weight double, iterations int")


def predict(design: DataFrame, w) -> DataFrame:
    """``z``, ``p`` and the 0/1 ``prediction`` (1 when z >= 0) per row."""
    z = array_score(F.col("features"), w)
    return (design.withColumn("z", z)
            .withColumn("p", stable_sigmoid(F.col("z")))
            .withColumn("prediction", (F.col("z") >= 0).cast("int")))
