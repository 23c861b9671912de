"""Trees, forests and boosting over a bounded table, and the jobs built on them."""

from __future__ import annotations

import numpy as np
import pytest

from larkspur.operators import boosting
from larkspur.plans import regression
from larkspur.plans.sales import MONTHLY_SALES_SQL
from oracle import duckdb_over


def error(y, w):
    return w @ (y - w @ y / w.sum()) ** 2


def plain_tree(x, y, w, min_leaf, min_split, depth):
    """The same tree, found by trying every split of every node."""
    best, found = 1e-9, None
    if len(y) >= min_split and depth:
        for feature in range(x.shape[1]):
            for cut in np.unique(x[:, feature])[:-1]:
                left = x[:, feature] <= cut
                if min(left.sum(), (~left).sum()) >= min_leaf:
                    gain = error(y, w) - error(y[left], w[left]) - error(y[~left], w[~left])
                    if gain > best * (1 + 1e-9):
                        best, found = gain, (feature, left)
    if not found:
        return lambda row: w @ y / w.sum()
    feature, left = found
    cut = (x[left, feature].max() + x[~left, feature].min()) / 2
    low, high = (plain_tree(x[s], y[s], w[s], min_leaf, min_split, depth - 1) for s in (left, ~left))
    return lambda row: (low if row[feature] <= cut else high)(row)


def depth_of(tree) -> int:
    level = np.zeros(len(tree.value), dtype=int)
    for node in np.flatnonzero(tree.feature >= 0):  # parents stand before their children
        level[tree.left[node]:tree.left[node] + 2] = level[node] + 1
    return int(level.max())


def check_folds(rows, parameter, values, folds):
    for value in values:
        own = [r for r in rows if r[parameter] == value and r["fold"] is not None]
        assert {r["fold"]: r["n"] for r in own} == folds
        assert all(0 <= r["mae"] <= r["rmse"] + 1e-9 and (r["r2"] is None or r["r2"] <= 1) for r in own)
        mean, = (r for r in rows if r[parameter] == value and r["fold"] is None)
        assert mean["n"] == sum(folds.values())
        assert mean["mae"] == pytest.approx(np.mean([r["mae"] for r in own]))
    assert len(rows) == len(values) * (len(folds) + 1)


def test_the_best_value_has_the_lowest_error_and_is_the_smallest(spark):
    rows = [("a", 1.0, 5.0), ("a", 2.0, 4.0), ("a", 3.0, 4.0), ("b", 9.0, None), ("b", 10.0, 7.0)]
    marked = regression.with_best(spark.createDataFrame(rows, "model string, value double, rmse double"))
    assert {(r["model"], r["value"]) for r in marked.where("is_best").collect()} == {("a", 2.0), ("b", 10.0)}


@pytest.mark.parametrize("job", ["tree_fit_predict", "forest_fit_predict", "adaboost_fit_predict"])
def test_fitted_models_beat_the_mean_on_the_holdout(spark, sf_small, job):
    rows = getattr(regression, job)(spark, sf_small).toPandas()
    assert len(rows) == -(-2 * 3572 // 10)
    spread = ((rows.monthly_sales - rows.monthly_sales.mean()) ** 2).sum()
    assert ((rows.monthly_sales - rows.prediction) ** 2).sum() < spread


def test_saved_models_predict_as_before(spark, sf_tiny):
    data = regression.model_panel(spark, sf_tiny)
    train, test = data.where("split = 'train'"), data.where("split = 'test'")
    models = regression.fit_models(train, ["tree", "forest", "adaboost"])
    regression.save_models(spark, models)
    paths = regression.save_models(spark, models)  # in place of the first ones
    for kind, model in models.items():
        again = regression.predict(kind, regression.load_model(spark, kind, paths[kind]), test)
        old = {r["rid"]: r["prediction"] for r in regression.predict(kind, model, test).collect()}
        assert {r["rid"]: r["prediction"] for r in again.collect()} == pytest.approx(old) and old
    rows = regression.sales_models_refit_save(spark, sf_tiny).collect()
    assert {r["model"]: r["path"] for r in rows} == paths and {r["n_train"] for r in rows} == {train.count()}


def test_reloaded_tree_and_comparison(spark, sf_tiny):
    assert regression.model_save_reload(spark, sf_tiny).where("prediction != reloaded_prediction").isEmpty()
    rows = regression.holdout_model_comparison(spark, sf_tiny).collect()
    assert {r["model"] for r in rows} == {"tree", "forest", "adaboost"} and all(r["mae"] <= r["rmse"] for r in rows)


def test_depths_of_the_tree_sweep(spark, sf_tiny):
    rows = regression.tree_depth_cv(spark, sf_tiny).collect()
    assert sorted(r["value"] for r in rows) == [5, 10, 15, 20] and {r["folds"] for r in rows} == {30}


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
def test_next_month_has_every_pair_once(spark, data_root, tables):
    import os

    from larkspur.plans.sales import MONTHLY_SALES_SQL

    base = os.path.join(data_root, tables)
    got = regression.next_month_sales(spark, base).collect()
    panel = duckdb_over(base).execute(MONTHLY_SALES_SQL).df()
    last = max(zip(panel.year, panel.month))
    expected = (last[0] + last[1] // 12, last[1] % 12 + 1)
    assert {(r["year"], r["month"]) for r in got} == {expected}
    pairs = sorted((r["customer_state"], r["product_category_name_english"]) for r in got)
    assert pairs == sorted(set(zip(panel.customer_state, panel.product_category_name_english)))
    assert all(panel.monthly_sales.min() <= r["predicted_sales"] <= panel.monthly_sales.max() for r in got)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_backtest_looks_at_earlier_months_only(spark, data_root, folder):
    base = f"{data_root}/{folder}"
    con = duckdb_over(base)
    con.execute(f"CREATE TABLE panel AS SELECT *, year * 12 + month AS i FROM ({MONTHLY_SALES_SQL}) p")
    expected = con.execute("""
        SELECT a.year, a.month, (SELECT COUNT(*) FROM panel e WHERE e.i < a.i) AS train_rows, COUNT(*) AS n,
               AVG(abs(a.monthly_sales - COALESCE(b.monthly_sales, 0))) AS mae,
               sqrt(AVG((a.monthly_sales - COALESCE(b.monthly_sales, 0)) ** 2)) AS rmse
        FROM panel a LEFT JOIN panel b ON b.i = a.i - 12 AND a.customer_state = b.customer_state
             AND a.product_category_name_english = b.product_category_name_english
        WHERE a.i >= (SELECT MIN(i) + 12 FROM panel) GROUP BY a.year, a.month, a.i ORDER BY a.i""").fetchall()
    got = sorted(regression.sales_forecast_backtest(spark, base).collect())
    assert expected and [tuple(r)[:4] for r in got] == [r[:4] for r in expected]
    for r, e in zip(got, expected):
        assert (r["last_year_mae"], r["last_year_rmse"]) == (pytest.approx(e[4]), pytest.approx(e[5]))
        assert 0 <= r["mae"] <= r["rmse"] + 1e-9
