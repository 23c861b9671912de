"""Sales regression jobs: fit, tune, refit, save and compare the regression
tree, the random forest and AdaBoost.R2 on the encoded monthly panel, and
forecast the next month.

Every job takes ``(spark, base_dir)`` like :mod:`larkspur.plans.sales`.  The
panel is small by construction (one row per year, month, state and category,
however many orders there are), so it is built once per job and shared with
every task, and the trees are dealt out (:mod:`larkspur.operators.ensembles`).
A panel above that module's bound is validated by jobs that deal out its rows.
"""

from __future__ import annotations

from pyspark import Broadcast
from pyspark.ml.regression import DecisionTreeRegressionModel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from larkspur.operators import ensembles as EN
from larkspur.operators import panel as PN
from larkspur.operators import sales as S
from larkspur.operators import tree_batch as TB
from larkspur.operators import trees as TR
from larkspur.operators.metrics import regression_metrics
from larkspur.operators.splits import ceil_share, contiguous_folds
from larkspur.session import fresh_path, materialize, work_dir
from larkspur.sources.retail import read_retail

TREE_DEPTHS = [5, 10, 15, 20]
FOREST_SIZES = [25, 50, 75, 100]
ADABOOST_RATES = [0.001, 0.01, 0.1, 1.0]
FINAL = {"tree": 20, "forest": 100, "adaboost": 0.01}
SWEEPS = {"tree": ("max_depth", TREE_DEPTHS), "forest": ("n_trees", FOREST_SIZES),
          "adaboost": ("learning_rate", ADABOOST_RATES)}
LABEL = PN.TARGET
OUTPUT_KEYS = S.PANEL_KEYS + ["state_code", "category_code"]
FOLD_METRICS = "value double, fold int, n long, mae double, rmse double, r2 double"


def model_panel(spark: SparkSession, base_dir: str) -> DataFrame:
    """The encoded panel with ``split``, ``fold`` (training rows only), a row
    id ``rid`` and a ``features`` vector."""
    panel = materialize(S.monthly_sales(read_retail(spark, base_dir)))
    split = PN.holdout(PN.encode_panel(panel))
    n = F.col("_n")
    fold = F.when(F.col("split") == "train",
                  contiguous_folds(F.col("_pos"), n - ceil_share(n, 2), PN.FOLDS))
    # A reliable checkpoint rather than a cache: the panel is read by many
    # fits, survives executor loss, and holds no memory after the job.
    return materialize(TR.assemble(split.withColumn("fold", fold), PN.FEATURES)
                       .withColumnRenamed("_pos", "rid").drop("_n"))


def _share(rows: DataFrame) -> Broadcast:
    shared = EN.share_table(rows, PN.FEATURES, LABEL)
    if shared is None:
        raise ValueError(f"a panel of more than {EN.MOST_ROWS:,} months, states and categories")
    return shared


def _fit_tree(train: DataFrame):
    return TR.regression_tree(LABEL, FINAL["tree"], TR.bins_for(train, PN.FEATURES)).fit(train)


def fit_models(train: DataFrame, kinds: list[str]) -> dict:
    """The final models over ``train``: a Spark ML tree, and tables of nodes for
    the forest and AdaBoost.R2, written once."""
    spark, models = train.sparkSession, {}
    for kind in kinds:
        if kind == "tree":
            models[kind] = _fit_tree(train)
        elif kind == "forest":
            models[kind] = materialize(EN.fit_forest(spark, _share(train), FINAL[kind]))
        else:
            models[kind] = materialize(EN.fit_boosting(spark, _share(train), FINAL[kind]))
    return models


def predict(kind: str, model, rows: DataFrame) -> DataFrame:
    """Add ``prediction`` to ``rows``, which have a row id ``rid``."""
    if kind == "tree":
        return model.setPredictionCol("prediction").transform(rows)
    combine = EN.mean_output if kind == "forest" else EN.median_output
    return rows.join(combine(EN.member_outputs(model, _share(rows)), "rid"), "rid")


def _fit_predict(spark: SparkSession, base_dir: str, kind: str) -> DataFrame:
    data = model_panel(spark, base_dir)
    model = fit_models(data.where(F.col("split") == "train"), [kind])[kind]
    return predict(kind, model, data.where(F.col("split") == "test")).select(*OUTPUT_KEYS, LABEL, "prediction")


def tree_fit_predict(spark: SparkSession, base_dir: str) -> DataFrame:
    """Depth-20 regression tree on the training months; holdout predictions."""
    return _fit_predict(spark, base_dir, "tree")


def forest_fit_predict(spark: SparkSession, base_dir: str) -> DataFrame:
    """100-tree random forest on the training months; holdout predictions."""
    return _fit_predict(spark, base_dir, "forest")


def adaboost_fit_predict(spark: SparkSession, base_dir: str) -> DataFrame:
    """AdaBoost.R2 (50 rounds, rate 0.01, depth-20 trees); holdout predictions."""
    return _fit_predict(spark, base_dir, "adaboost")


def model_save_reload(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fit the depth-20 tree, save it (twice, the second time over the first),
    load it back and predict the holdout with both models."""
    data = model_panel(spark, base_dir)
    model, test = _fit_tree(data.where(F.col("split") == "train")), data.where(F.col("split") == "test")
    path = fresh_path(spark, "tree_model")
    model.write().overwrite().save(path)
    model.write().overwrite().save(path)
    reloaded = DecisionTreeRegressionModel.load(path)
    scored = model.setPredictionCol("prediction").transform(test)
    scored = reloaded.setPredictionCol("reloaded_prediction").transform(scored)
    return scored.select("year", "month", "state_code", "category_code", "prediction",
                         "reloaded_prediction")


def fold_metrics(data: DataFrame, kind: str) -> DataFrame:
    """``FOLD_METRICS`` of every value of a model's sweep and every fold."""
    spark, (_, values) = data.sparkSession, SWEEPS[kind]
    train = data.where(F.col("split") == "train")
    folds = [r["fold"] for r in train.select("fold").distinct().orderBy("fold").collect()]
    shared = EN.share_table(train, PN.FEATURES, LABEL)
    if shared is not None:
        validate = {"tree": EN.validate_trees, "forest": EN.validate_forests, "adaboost": EN.validate_boosting}
        predictions = validate[kind](spark, shared, folds, values)
    elif kind == "adaboost":
        bins = TR.bins_for(train, PN.FEATURES)
        rows = TR.cross_validate(train, LABEL, lambda rate: TR.AdaBoostR2(LABEL, rate=rate, max_bins=bins),
                                 values, PN.FOLDS)
        return spark.createDataFrame(rows, FOLD_METRICS)
    else:
        predictions = (_trees_by_level if kind == "tree" else _forests_by_level)(train)
    scored = predictions.join(train.select("rid", LABEL), "rid")
    return regression_metrics(scored, LABEL, "prediction", by=["value", "fold"]).select(
        F.col("value").cast("double").alias("value"), "fold", "n", "mae", "rmse", "r2")


def _with_means(per_fold: DataFrame, name: str, kind: str) -> DataFrame:
    """Fold metrics with a row of their means (fold null) for every value."""
    per_fold = materialize(per_fold)
    means = per_fold.groupBy("value").agg(
        F.lit(None).cast("int").alias("fold"), F.sum("n").alias("n"),
        *[F.avg(metric).alias(metric) for metric in ("mae", "rmse", "r2")])
    return per_fold.unionByName(means).select(
        F.col("value").cast(kind).alias(name), "fold", "n", "mae", "rmse", "r2")


def _fold_models(folds: DataFrame, replicas: int = 1) -> tuple[DataFrame, DataFrame]:
    """Training and scoring rows for one tree per fold (times ``replicas``).

    Model ``fold * replicas + r`` trains on every row outside ``fold`` and
    scores the rows of ``fold``.  The model table has one row per model
    (bounded by folds x replicas) and is broadcast."""
    spark = folds.sparkSession
    x = F.array(*[F.col(c).cast("double") for c in PN.FEATURES]).alias("x")
    base = folds.select("rid", "fold", F.col(LABEL).alias("y"), x)
    n_folds = base.agg(F.max("fold")).first()[0] + 1
    models = spark.range(n_folds * replicas).select(
        F.col("id").alias("model"), (F.col("id") / replicas).cast("int").alias("m_fold"),
        (F.col("id") % replicas).cast("int").alias("replica"))
    train = (base.crossJoin(F.broadcast(models)).where(F.col("fold") != F.col("m_fold")))
    score = base.join(F.broadcast(models), base["fold"] == models["m_fold"], "inner")
    return train, score


def _trees_by_level(folds: DataFrame) -> DataFrame:
    """value (the depth), fold, rid and prediction of the fold trees.  All
    thirty grow together in one level-wise pass sequence, and the depth-5, 10
    and 15 trees are the first levels of the depth-20 trees."""
    train, score = _fold_models(folds)
    preds = TB.grow(train.select("model", "rid", F.lit(1.0).alias("w"), "y", "x"),
                    score.select("model", "rid", "x"), max(TREE_DEPTHS), TREE_DEPTHS,
                    min_leaf=2, min_split=6)
    return preds.select(F.col("depth").alias("value"), F.col("model").cast("int").alias("fold"), "rid", "prediction")


def tree_depth_cv(spark: SparkSession, base_dir: str) -> DataFrame:
    """Thirty-fold validation of the regression tree at depths 5, 10, 15 and
    20 (two rows per leaf, six to split)."""
    return _mean_over_folds(fold_metrics(model_panel(spark, base_dir), "tree"), "tree")


def _mean_over_folds(per_fold: DataFrame, model: str) -> DataFrame:
    return (per_fold.groupBy("value")
            .agg(F.count("*").alias("folds"), F.avg("mae").alias("mae"),
                 F.avg("rmse").alias("rmse"), F.avg("r2").alias("r2"))
            .select(F.lit(model).alias("model"), F.lit(SWEEPS[model][0]).alias("param"), "value",
                    "folds", "mae", "rmse", "r2"))


def poisson_one(u) -> "F.Column":
    """A Poisson(1) draw from a uniform ``u`` in [0, 1), by its CDF."""
    from math import exp, factorial

    cdf, total = [], 0.0
    for k in range(12):
        total += exp(-1.0) / factorial(k)
        cdf.append(total)
    draw = F.lit(len(cdf))
    for k in reversed(range(len(cdf))):
        draw = F.when(u < cdf[k], F.lit(k)).otherwise(draw)
    return draw.cast("double")


def _forests_by_level(folds: DataFrame, max_rows_per_pass: int = 1_500_000) -> DataFrame:
    """value (the number of trees), fold, rid and prediction of the fold
    forests.  Bagged trees of several folds grow together; bootstrap counts are
    Poisson(1) draws from a seeded hash of (fold, tree, row); a forest of k
    trees averages the first k.  Folds are taken in groups so that one pass
    sequence holds at most ``max_rows_per_pass`` bagged rows."""
    n_trees = max(FOREST_SIZES)
    train, score = _fold_models(folds, replicas=n_trees)
    u = (F.pmod(F.xxhash64(F.lit(1), "m_fold", "replica", "rid"), F.lit(1 << 40))
         / float(1 << 40))
    train = train.withColumn("w", poisson_one(u))
    group = max(1, min(PN.FOLDS, max_rows_per_pass // max(1, folds.count() * n_trees)))
    preds = None
    for start in range(0, PN.FOLDS, group):
        chosen = (F.col("m_fold") >= start) & (F.col("m_fold") < start + group)
        part = TB.grow(train.where(chosen).select("model", "rid", "w", "y", "x"),
                       score.where(chosen).select("model", "rid", "x"), TB.NO_DEPTH_LIMIT, [TB.NO_DEPTH_LIMIT],
                       min_leaf=2, min_split=3)
        preds = part if preds is None else preds.unionByName(part)
    sizes = F.explode(F.array(*[F.lit(k) for k in FOREST_SIZES]))
    return (preds.withColumn("fold", (F.col("model") / n_trees).cast("int")).withColumn("value", sizes)
            .where(F.col("model") % n_trees < F.col("value"))
            .groupBy("value", "fold", "rid").agg(F.avg("prediction").alias("prediction")))


def forest_size_cv(spark: SparkSession, base_dir: str) -> DataFrame:
    """Thirty-fold validation of forests of 25, 50, 75 and 100 trees (two rows
    per leaf, three to split, every feature tried, no depth limit)."""
    return _mean_over_folds(fold_metrics(model_panel(spark, base_dir), "forest"), "forest")


def forest_size_folds(spark: SparkSession, base_dir: str) -> DataFrame:
    """The errors behind :func:`forest_size_cv`, fold by fold, and their means."""
    return _with_means(fold_metrics(model_panel(spark, base_dir), "forest"), "n_trees", "int")


def adaboost_rate_cv(spark: SparkSession, base_dir: str) -> DataFrame:
    """Thirty-fold validation of AdaBoost.R2 (50 rounds over depth-20 trees) at
    rates 0.001, 0.01, 0.1 and 1."""
    return _mean_over_folds(fold_metrics(model_panel(spark, base_dir), "adaboost"), "adaboost")


def adaboost_rate_folds(spark: SparkSession, base_dir: str) -> DataFrame:
    """The errors behind :func:`adaboost_rate_cv`, fold by fold, and their means."""
    return _with_means(fold_metrics(model_panel(spark, base_dir), "adaboost"), "rate", "double")


def with_best(report: DataFrame) -> DataFrame:
    """Mark, per model, the value with the lowest mean RMSE (ties: smaller
    value)."""
    order = Window.partitionBy("model").orderBy(F.col("rmse").asc_nulls_last(), "value")
    return report.withColumn("is_best", F.row_number().over(order) == 1)


def _tuning(data: DataFrame) -> DataFrame:
    """Fold metrics of all three sweeps, by ``model``."""
    parts = [fold_metrics(data, kind).withColumn("model", F.lit(kind)) for kind in SWEEPS]
    return materialize(parts[0].unionByName(parts[1]).unionByName(parts[2]))


def _tuning_means(per_fold: DataFrame) -> DataFrame:
    return per_fold.groupBy("model", "value").agg(
        F.count("*").cast("int").alias("folds"), F.sum("n").alias("n"),
        *[F.avg(metric).alias(metric) for metric in ("mae", "rmse", "r2")])


def tuning_grid_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean validation metrics of all three sweeps, best value per model."""
    names = F.create_map(*[F.lit(part) for kind, (name, _) in SWEEPS.items() for part in (kind, name)])
    means = _tuning_means(_tuning(model_panel(spark, base_dir))).withColumn("param", names[F.col("model")])
    return with_best(means.select("model", "param", "value", "folds", "mae", "rmse", "r2"))


def tuning_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """The study's tuning table: mean validation errors of the forest (rf), the
    tree (dtr) and AdaBoost (ada) at every parameter value."""
    short = F.create_map(*[F.lit(part) for part in ("forest", "rf", "tree", "dtr", "adaboost", "ada")])
    return _tuning_means(_tuning(model_panel(spark, base_dir))).withColumn("model", short[F.col("model")])


def _compare(models: dict, test: DataFrame) -> DataFrame:
    parts = [predict(kind, model, test).select(F.lit(kind).alias("model"), LABEL, "prediction")
             for kind, model in models.items()]
    scored = parts[0]
    for part in parts[1:]:
        scored = scored.unionByName(part)
    return regression_metrics(scored, LABEL, "prediction", by=["model"]).select("model", "n", "mae", "rmse", "r2")


def holdout_model_comparison(spark: SparkSession, base_dir: str) -> DataFrame:
    """Holdout MAE, RMSE and R-squared of the three refitted models."""
    data = model_panel(spark, base_dir)
    return _compare(fit_models(data.where(F.col("split") == "train"), list(FINAL)),
                    data.where(F.col("split") == "test"))


def save_models(spark: SparkSession, models: dict) -> dict[str, str]:
    """Save each model to its folder of the session's work area, in place of
    one that the session saved there before."""
    paths = {kind: f"{work_dir(spark)}/larkspur/models/{kind}" for kind in models}
    for kind, model in models.items():
        if kind == "tree":
            model.write().overwrite().save(paths[kind])
        else:
            model.write.mode("overwrite").parquet(paths[kind])
    return paths


def load_model(spark: SparkSession, kind: str, path: str):
    """A model saved by :func:`save_models`, for :func:`predict`."""
    return DecisionTreeRegressionModel.load(path) if kind == "tree" else spark.read.parquet(path)


def sales_models_refit_save(spark: SparkSession, base_dir: str) -> DataFrame:
    """Refit the tree, forest and AdaBoost on all training months and save them."""
    train = model_panel(spark, base_dir).where(F.col("split") == "train")
    models = fit_models(train, list(FINAL))
    paths, n_train = save_models(spark, models), train.count()
    rows = [(kind, str(FINAL[kind]), paths[kind], n_train) for kind in models]
    return spark.createDataFrame(rows, "model string, setting string, path string, n_train long")


def next_month_sales(spark: SparkSession, base_dir: str) -> DataFrame:
    """Forecast of the month after the latest one for every state and category
    sold together so far, by a forest grown on all known months."""
    panel = materialize(PN.encode_panel(materialize(S.monthly_sales(read_retail(spark, base_dir)))))
    known = panel.withColumn("rid", F.xxhash64(*S.PANEL_KEYS)).withColumn("fold", F.lit(0))
    forest = materialize(EN.fit_forest(spark, _share(known), FINAL["forest"]))
    after = panel.agg(F.max(F.col("year") * 12 + F.col("month")).alias("_next"))
    wanted = panel.select(S.STATE, S.CATEGORY, "state_code", "category_code").distinct().crossJoin(
        F.broadcast(after)).select(
        F.floor(F.col("_next") / 12).cast("int").alias("year"), (F.col("_next") % 12 + 1).cast("int").alias("month"),
        S.STATE, S.CATEGORY, "state_code", "category_code", F.lit(None).cast("double").alias(LABEL),
        (F.col("state_code").cast("long") * (1 << 31) + F.col("category_code")).alias("rid"),
        F.lit(1).alias("fold"))
    return predict("forest", forest, materialize(wanted)).select(
        *S.PANEL_KEYS, F.col("prediction").alias("predicted_sales"))


def sales_forecast_backtest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Errors of the forest in every month that has a year behind it, grown on
    earlier months only, beside those of repeating last year's figures."""
    index = F.col("year") * 12 + F.col("month")
    panel = materialize(PN.encode_panel(materialize(S.monthly_sales(read_retail(spark, base_dir)))))
    panel = panel.withColumn("rid", F.xxhash64(*S.PANEL_KEYS)).withColumn("fold", index)
    sizes = {r["fold"]: r["count"] for r in panel.groupBy("fold").count().collect()}  # one row a month
    tested = [month for month in sorted(sizes) if month >= min(sizes) + 12]
    outputs = EN.backtest_forests(spark, _share(panel), tested, FINAL["forest"])

    last_year = panel.select((F.col("year") + 1).alias("year"), "month", S.STATE, S.CATEGORY,
                             F.col(LABEL).alias("_last_year"))
    scored = materialize(panel.join(outputs, ["fold", "rid"]).join(last_year, S.PANEL_KEYS, "left")
                         .fillna(0.0, ["_last_year"]))
    months = ["year", "month"]
    forest = regression_metrics(scored, LABEL, "prediction", by=months)
    repeated = regression_metrics(scored, LABEL, "_last_year", by=months).select(
        *months, F.col("mae").alias("last_year_mae"), F.col("rmse").alias("last_year_rmse"))
    earlier = [((month - 1) // 12, (month - 1) % 12 + 1, sum(n for other, n in sizes.items() if other < month))
               for month in tested]
    return (spark.createDataFrame(earlier, "year int, month int, train_rows long").join(forest, months)
            .join(repeated, months)
            .select(*months, "train_rows", "n", "mae", "rmse", "r2", "last_year_mae", "last_year_rmse"))


def sales_regression_study(spark: SparkSession, base_dir: str) -> DataFrame:
    """The whole sales modelling job: tune the three regressors by 30-fold
    validation, refit each at its typed-in final setting, save, and compare on
    the holdout.  Returns the tuning table and the holdout rows together."""
    data = model_panel(spark, base_dir)
    tuning = with_best(_tuning_means(_tuning(data))).select(
        F.lit("validation").alias("stage"), "model", "value", "mae", "rmse", "r2", "is_best")
    models = fit_models(data.where(F.col("split") == "train"), list(FINAL))
    save_models(spark, models)
    compared = _compare(models, data.where(F.col("split") == "test")).select(
        F.lit("holdout").alias("stage"), "model", F.lit(None).cast("double").alias("value"), "mae", "rmse", "r2",
        F.lit(None).cast("boolean").alias("is_best"))
    return tuning.unionByName(compared)
