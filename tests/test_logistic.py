from __future__ import annotations

import os
from functools import partial

import numpy as np
import pytest
from pyspark.sql import functions as F

from larkspur.operators import logistic as L
from larkspur.plans import logistic as P
from oracle import assert_same, duckdb_over

SQL_CASES = [
    (P.mail_design_matrix, P.MAIL_DESIGN_MATRIX_SQL),
    (P.mail_shape, P.MAIL_SHAPE_SQL),
    (P.mail_null_cells, P.MAIL_NULL_CELLS_SQL),
    (P.logit_gradient, P.LOGIT_GRADIENT_SQL),
]


@pytest.mark.parametrize("job,sql", SQL_CASES, ids=[j.__name__ for j, _ in SQL_CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_logistic_job_matches_sql(spark, data_root, job, sql, folder):
    base = os.path.join(data_root, folder)
    assert_same(job(spark, base), duckdb_over(base), sql)


def numpy_ascent(X, y, rate, lam, max_iter, tol=1e-2):
    w = np.zeros(X.shape[1])
    history = []
    for it in range(1, max_iter + 1):
        z = X @ w
        p = np.where(z >= 0, 1 / (1 + np.exp(-np.abs(z))), np.exp(-np.abs(z)) / (1 + np.exp(-np.abs(z))))
        g = X.T @ (y - p) - lam * w
        w = w + rate * g
        history.append(w.copy())
        if np.mean(np.abs(g)) < tol:
            break
    return w, history


def _local(spark, base):
    data, width = P.design(spark, base)
    pdf = data.toPandas()
    train = pdf[pdf.split == "train"]
    X = np.array(train.features.tolist())
    return data, width, X, train.label.to_numpy(), pdf


@pytest.mark.parametrize("engine", ["blocks", "aggregate"])
def test_engines_match_numpy(spark, sf_small, engine):
    data, width, X, y, pdf = _local(spark, sf_small)
    runs = [L.Run(rate=1e-4), L.Run(rate=1e-3, lam=0.0625)]
    L.gradient_ascent(data, width, runs, max_iter=6, trace=True, engine=engine)
    for run in runs:
        w, hist = numpy_ascent(X, y, run.rate, run.lam, 6)
        assert run.iterations == len(hist)
        np.testing.assert_allclose(run.weights, w, rtol=1e-9, atol=1e-12)
        test = pdf[pdf.split == "test"]
        Xt = np.array(test.features.tolist())
        acc = np.mean(((Xt @ hist[-1]) >= 0) == (test.label.to_numpy() == 1))
        assert run.trace[-1][1] == "test" and run.trace[-1][2] == pytest.approx(acc)


def test_small_example_by_hand(spark):
    # Made-up rows (x, y): (0, 0), (1, 1), (2, 1), (3, 1) at rate 0.1.
    rows = [("train", i, [1.0, float(x)], float(yv)) for i, (x, yv) in enumerate([(0, 0), (1, 1), (2, 1), (3, 1)])]
    data = spark.createDataFrame(rows, "split string, row_id long, features array<double>, label double")
    runs = L.gradient_ascent(data, 2, [L.Run(rate=0.1), L.Run(rate=0.1, lam=1.0)], max_iter=2,
                             splits=("train",))
    np.testing.assert_allclose(runs[0].weights, [0.147708680, 0.487176106], atol=1e-9)
    np.testing.assert_allclose(runs[1].weights, [0.137708680, 0.457176106], atol=1e-9)


def test_full_fit_stops_at_cap(spark, sf_tiny):
    out = P.logit_fit(spark, sf_tiny).orderBy("feature_index").collect()
    data, width, X, y, _ = _local(spark, sf_tiny)
    w, hist = numpy_ascent(X, y, 1e-6, 0.0, 1000)
    assert len(out) == 58 and out[0]["iterations"] == len(hist)
    np.testing.assert_allclose([r["weight"] for r in out], w, rtol=1e-7, atol=1e-10)


def accuracies(history, pdf, split):
    own = pdf[pdf.split == split]
    X, y = np.array(own.features.tolist()), own.label.to_numpy() == 1
    return [np.mean(((X @ w) >= 0) == y) for w in history]


@pytest.fixture
def few_steps(monkeypatch):
    """The studies with 20 steps in place of a thousand."""
    monkeypatch.setattr(L, "gradient_ascent", partial(L.gradient_ascent, max_iter=20))
    return 20


def test_l2_fit_and_study_follow_the_steps(spark, sf_tiny, few_steps):
    _, _, X, y, pdf = _local(spark, sf_tiny)
    got = P.logit_l2_fit(spark, sf_tiny).orderBy("feature_index").collect()
    w, hist = numpy_ascent(X, y, 1e-3, 2.0 ** -4, few_steps)
    assert {r["iterations"] for r in got} == {len(hist)}
    np.testing.assert_allclose([r["weight"] for r in got], w, rtol=1e-6, atol=1e-9)
    study = {(r["lambda"], r["split"]): r for r in P.logistic_l2_study(spark, sf_tiny).collect()}
    assert {lam for lam, _ in study} == {0.0, *(2.0 ** k for k in range(-8, 3, 2))} and len(study) == 14
    for split in ("train", "test"):
        assert study[2.0 ** -4, split]["accuracy"] == pytest.approx(accuracies([w], pdf, split)[0])


def test_traces_hold_the_accuracy_after_every_step(spark, sf_tiny, few_steps):
    _, _, X, y, pdf = _local(spark, sf_tiny)
    _, hist = numpy_ascent(X, y, 1e-4, 0.0, few_steps)
    trace = P.logit_trace(spark, sf_tiny).toPandas()
    study = P.logistic_rate_study(spark, sf_tiny).toPandas()
    assert set(study.rate) == {1.0, 1e-2, 1e-4, 1e-6}
    for split in ("train", "test"):
        expected = accuracies(hist, pdf, split)
        for rows in (trace, study[study.rate == 1e-4]):
            own = rows[rows.split == split].sort_values("iteration")
            assert own.iteration.tolist() == list(range(1, len(hist) + 1))
            # Rounding may move a row that stands on the boundary.
            np.testing.assert_allclose(own.accuracy, expected, atol=1.5 / (pdf.split == split).sum())


def test_predict_has_no_nan_and_matches_sign(spark, sf_tiny):
    pred = P.logit_predict(spark, sf_tiny)
    bad = pred.where(F.isnan("p") | ((F.col("z") >= 0) != (F.col("prediction") == 1))).count()
    assert bad == 0
    assert pred.count() == P.mail_design_matrix(spark, sf_tiny).count()


def test_lbfgs_reaches_the_optimum(spark, sf_small):
    got = np.array([r["weight"] for r in P.logit_lbfgs_fit(spark, sf_small).orderBy("feature_index").collect()])
    _, _, X, y, _ = _local(spark, sf_small)
    lam = 2.0 ** -4
    w = got.copy()
    for _ in range(50):  # Newton steps from the Spark solution
        z = X @ w
        p = 1 / (1 + np.exp(-z))
        reg = np.r_[0.0, lam * w[1:]]
        grad = X.T @ (p - y) + reg
        H = X.T @ (X * (p * (1 - p))[:, None]) + np.diag(np.r_[0.0, [lam] * (len(w) - 1)])
        w = w - np.linalg.solve(H, grad)
    assert np.all((np.abs(got - w) <= 1e-6) | (np.abs(got - w) <= 1e-4 * np.abs(w)))


def test_unequal_widths_are_rejected(spark):
    from larkspur.sources.numeric import shape

    a = spark.createDataFrame([(1, 0.0, 1.0, 1)], "row_id long, c01 double, c02 double, is_spam int")
    b = spark.createDataFrame([(2, 0.0, 1)], "row_id long, c01 double, is_spam int")
    with pytest.raises(ValueError, match="differ in width"):
        shape({"train": a, "test": b})
