"""Classification and regression metrics as single aggregations.

Both functions take a ``by`` list so many models, splits or parameter values
are scored in one pass.  A ratio whose denominator is zero is null rather than
an error.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def classification_metrics(df: DataFrame, label: str = "label", prediction: str = "prediction",
                           by: list[str] | None = None) -> DataFrame:
    """``n, tp, tn, fp, fn, accuracy, precision, recall, fscore`` with class 1
    positive."""
    y, p = F.col(label), F.col(prediction)
    counts = df.groupBy(*(by or [])).agg(
        F.count("*").alias("n"),
        F.count_if((y == 1) & (p == 1)).alias("tp"),
        F.count_if((y == 0) & (p == 0)).alias("tn"),
        F.count_if((y == 0) & (p == 1)).alias("fp"),
        F.count_if((y == 1) & (p == 0)).alias("fn"))
    tp, tn, fp, fn = (F.col(c).cast("double") for c in ("tp", "tn", "fp", "fn"))
    precision = F.try_divide(tp, tp + fp)
    recall = F.try_divide(tp, tp + fn)
    return (counts
            .withColumn("accuracy", F.try_divide(tp + tn, F.col("n").cast("double")))
            .withColumn("precision", precision)
            .withColumn("recall", recall)
            .withColumn("fscore", F.try_divide(F.col("precision") * F.col("recall") * 2,
                                               F.col("precision") + F.col("recall"))))


def regression_metrics(df: DataFrame, label: str = "label", prediction: str = "prediction",
                       by: list[str] | None = None) -> DataFrame:
    """``n, mae, rmse, r2``; r2 = 1 - SSE / SST with the group's own mean,
    null when the targets are all equal, and possibly negative."""
    err = F.col(label) - F.col(prediction)
    agg = df.groupBy(*(by or [])).agg(
        F.count("*").alias("n"),
        F.avg(F.abs(err)).alias("mae"),
        F.avg(err * err).alias("_mse"),
        F.var_pop(F.col(label)).alias("_var"))
    return (agg.withColumn("rmse", F.sqrt("_mse"))
            .withColumn("r2", F.when(F.col("_var") > 0, 1 - F.col("_mse") / F.col("_var")))
            .drop("_mse", "_var"))
