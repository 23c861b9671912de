"""Logistic regression jobs over the two numeric mail feature files.

Every job takes ``(spark, base_dir)``; ``base_dir`` holds ``mail_train`` and
``mail_test`` as Parquet: ``row_id``, the feature columns, then the 0/1
label.  Rows become ``[1, x1, ..., xd]`` with empty cells read as 0.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larkspur.operators import logistic as L
from larkspur.sources import numeric as N

RATES = [1.0, 1e-2, 1e-4, 1e-6]
L2_RATE = 1e-3
L2_LAMBDAS = [2.0 ** k for k in (-8, -6, -4, -2, 0, 2)]
COMPARED_LAMBDA = 2.0 ** -4

# ---------------------------------------------------------------- SQL ------



def _design_sql(table: str, split: str, columns: list[str]) -> str:
    xs = ", ".join(f"COALESCE(CAST({c} AS DOUBLE), 0.0)" for c in columns)
    return (f"SELECT '{split}' AS split, CAST(row_id AS BIGINT) AS row_id, [1.0, {xs}] AS features,"
            f" CAST(is_spam AS DOUBLE) AS label FROM {table}")


MAIL_COLUMNS = [f"c{i:02d}" for i in range(1, 58)]

MAIL_DESIGN_MATRIX_SQL = (_design_sql("mail_train", "train", MAIL_COLUMNS) + "\nUNION ALL\n"
                          + _design_sql("mail_test", "test", MAIL_COLUMNS))

MAIL_SHAPE_SQL = """
SELECT 'train' AS split, CAST(COUNT(*) AS BIGINT) AS n_rows, CAST(57 AS INTEGER) AS n_features
FROM mail_train
UNION ALL
SELECT 'test', CAST(COUNT(*) AS BIGINT), CAST(57 AS INTEGER) FROM mail_test
"""

MAIL_NULL_CELLS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{split}' AS split, '{c}' AS column_name,"
    f" CAST(COUNT(*) FILTER (WHERE {c} IS NULL) AS BIGINT) AS null_cells FROM {table}"
    for split, table in (("train", "mail_train"), ("test", "mail_test")) for c in MAIL_COLUMNS)

LOGIT_GRADIENT_SQL = "\nUNION ALL\n".join(
    [f"SELECT CAST(0 AS INTEGER) AS feature_index, SUM(is_spam - 0.5) AS gradient FROM mail_train"]
    + [f"SELECT CAST({j} AS INTEGER), SUM(COALESCE({c}, 0.0) * (is_spam - 0.5)) FROM mail_train"
       for j, c in enumerate(MAIL_COLUMNS, start=1)])

# --------------------------------------------------------------- jobs ------


def _tables(spark: SparkSession, base_dir: str) -> dict[str, DataFrame]:
    base = base_dir.rstrip("/")
    return {"train": N.read_feature_table(spark, f"{base}/mail_train.parquet"),
            "test": N.read_feature_table(spark, f"{base}/mail_test.parquet")}


def design(spark: SparkSession, base_dir: str) -> tuple[DataFrame, int]:
    """Both files as one design matrix, and its width (with the intercept)."""
    tables = _tables(spark, base_dir)
    width = N.check_same_width(tables) + 1
    out = N.design_matrix(tables["train"], "train").unionByName(
        N.design_matrix(tables["test"], "test"))
    return out, width


def mail_design_matrix(spark: SparkSession, base_dir: str) -> DataFrame:
    """Intercept-first feature vectors and labels of both files."""
    return design(spark, base_dir)[0]


def mail_shape(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows and feature count per file; unequal widths are rejected."""
    return N.shape(_tables(spark, base_dir))


def mail_null_cells(spark: SparkSession, base_dir: str) -> DataFrame:
    """Empty cells per file and feature column."""
    tables = _tables(spark, base_dir)
    return N.null_cells(tables["train"], "train").unionByName(N.null_cells(tables["test"], "test"))


def logit_gradient(spark: SparkSession, base_dir: str) -> DataFrame:
    """Gradient at w = 0 over the training file, one row per feature."""
    data, width = design(spark, base_dir)
    train = data.where(F.col("split") == "train")
    resid = F.col("label") - 0.5
    sums = train.agg(*[F.sum(F.col("features")[j] * resid).alias(f"g{j}") for j in range(width)])
    pairs = F.explode(F.array(*[F.struct(F.lit(j).alias("feature_index"),
                                         F.col(f"g{j}").alias("gradient")) for j in range(width)]))
    return sums.select(pairs.alias("p")).select("p.feature_index", "p.gradient")


def _fit(spark: SparkSession, base_dir: str, runs: list[L.Run], **kw) -> list[L.Run]:
    data, width = design(spark, base_dir)
    return L.gradient_ascent(data, width, runs, **kw)


def logit_fit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Unpenalised fit at rate 1e-6: final weights and iterations."""
    run = _fit(spark, base_dir, [L.Run(rate=1e-6)])[0]
    return L.weights_frame(spark, run)


def l2_weights(spark: SparkSession, base_dir: str) -> L.Run:
    return _fit(spark, base_dir, [L.Run(rate=L2_RATE, lam=COMPARED_LAMBDA)])[0]


def logit_l2_fit(spark: SparkSession, base_dir: str) -> DataFrame:
    """L2-penalised fit (lambda 2^-4, intercept penalised) at rate 1e-3."""
    return L.weights_frame(spark, l2_weights(spark, base_dir))


def logit_predict(spark: SparkSession, base_dir: str) -> DataFrame:
    """Score, probability and class of every row with the L2 weights."""
    run = l2_weights(spark, base_dir)
    data, _ = design(spark, base_dir)
    return L.predict(data, run.weights).select("split", "row_id", "z", "p", "prediction")


def _trace_frame(spark: SparkSession, runs: list[L.Run], key: str | None) -> DataFrame:
    rows = [((r.rate,) if key else ()) + (int(it), s, float(a) if a is not None else None)
            for r in runs for it, s, a in r.trace]
    schema = ("rate double, " if key else "") + "iteration int, split string, accuracy double"
    return spark.createDataFrame(rows, schema)


def logit_trace(spark: SparkSession, base_dir: str) -> DataFrame:
    """Train and test accuracy after every step of the fit at rate 1e-4."""
    runs = _fit(spark, base_dir, [L.Run(rate=1e-4)], trace=True)
    return _trace_frame(spark, runs, None)


def logistic_rate_study(spark: SparkSession, base_dir: str) -> DataFrame:
    """Accuracy traces of the fits at rates 1, 1e-2, 1e-4 and 1e-6, run
    together in shared passes."""
    runs = _fit(spark, base_dir, [L.Run(rate=r) for r in RATES], trace=True)
    return _trace_frame(spark, runs, "rate")


def logistic_l2_study(spark: SparkSession, base_dir: str) -> DataFrame:
    """Final train and test accuracy for lambda = 2^k, k in -8..2 step 2, and
    the unpenalised baseline, all at rate 1e-3."""
    runs = [L.Run(rate=L2_RATE, lam=lam) for lam in L2_LAMBDAS + [0.0]]
    runs = _fit(spark, base_dir, runs, final_accuracy=True)
    rows = [(r.lam, s, float(r.final_accuracy[s]), r.iterations)
            for r in runs for s in ("train", "test")]
    return spark.createDataFrame(rows, "lambda double, split string, accuracy double, iterations int")


def lbfgs_weights(data: DataFrame, width: int, lam: float = COMPARED_LAMBDA) -> list[float]:
    """The converged weights, intercept first, over the training rows of a
    design matrix of ``width`` columns."""
    train = (data.where(F.col("split") == "train")
             .select(array_to_vector(F.slice("features", 2, width - 1)).alias("x"), "label"))
    n = train.count()
    model = LogisticRegression(featuresCol="x", labelCol="label", regParam=lam / n,
                               elasticNetParam=0.0, standardization=False, fitIntercept=True,
                               maxIter=10000, tol=1e-12).fit(train)
    return [model.intercept] + [float(v) for v in model.coefficients.toArray()]


def logit_lbfgs_fit(spark: SparkSession, base_dir: str, lam: float = COMPARED_LAMBDA) -> DataFrame:
    """Converged L2 fit with a free intercept, by Spark ML's L-BFGS solver.

    Spark minimises mean loss + regParam/2 |w|^2, so regParam = lambda / n
    gives the optimum of the summed loss + lambda/2 |w|^2."""
    coefficients = lbfgs_weights(*design(spark, base_dir), lam)
    rows = [(j, float(v)) for j, v in enumerate(coefficients)]
    return spark.createDataFrame(rows, "feature_index int, weight double")
