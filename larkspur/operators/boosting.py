"""Square-loss AdaBoost.R2 building blocks.

One boosting round (Drucker, 1997, with shrinkage ``rate``) turns the current
row weights ``u`` (summing to 1) and a fitted model's predictions into:

    L_i  = (|y_i - f_i| / max_j |y_j - f_j|)^2      (0 everywhere if the max is 0)
    e    = sum_i u_i L_i
    beta = e / (1 - e)
    tree weight = rate * ln(1 / beta)
    u_i <- u_i * beta^((1 - L_i) * rate), rescaled to sum to 1

with two stopping cases: ``e == 0`` keeps the model with weight 1 and leaves
``u`` as it is; ``e >= 0.5`` rejects it (null weight), ``u`` unchanged.

The ensemble predicts by the weighted median of its members: the smallest
member output whose cumulative weight reaches half the total.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def round_update(df: DataFrame, label: str, prediction: str, weight: str,
                 rate: float = 1.0) -> DataFrame:
    """Add ``loss``, ``new_weight``, ``e``, ``beta`` and ``tree_weight``.

    Three global sums are needed (the largest error, the weighted loss and
    the new weights' total); each is a one-row aggregate joined back, so the
    rows are never gathered in one place."""
    err = F.abs(F.col(label) - F.col(prediction))
    max_err = df.agg(F.max(err).alias("_max_err"))
    with_loss = (df.crossJoin(F.broadcast(max_err))
                 .withColumn("loss", F.when(F.col("_max_err") > 0,
                                            F.pow(err / F.col("_max_err"), 2))
                             .otherwise(F.lit(0.0)))
                 .drop("_max_err"))
    e = with_loss.agg(F.sum(F.col(weight) * F.col("loss")).alias("e"))
    beta = F.col("e") / (1 - F.col("e"))
    active = (F.col("e") > 0) & (F.col("e") < 0.5)
    stepped = (with_loss.crossJoin(F.broadcast(e))
               .withColumn("beta", F.when(active, beta))
               .withColumn("tree_weight",
                           F.when(F.col("e") == 0, F.lit(1.0))
                           .when(active, F.lit(rate) * F.log(1 / F.col("beta"))))
               .withColumn("_raw", F.when(active, F.col(weight) * F.pow(
                   F.col("beta"), (1 - F.col("loss")) * rate)).otherwise(F.col(weight))))
    total = stepped.agg(F.sum("_raw").alias("_total"))
    return (stepped.crossJoin(F.broadcast(total))
            .withColumn("new_weight", F.col("_raw") / F.col("_total"))
            .drop("_raw", "_total"))


def weighted_median(outputs: list[Column], weights: list[Column | float]) -> Column:
    """Row-local weighted median of member outputs.

    Members with a null output are left out with their weight.  The smallest
    output whose cumulative weight reaches half of the remaining total wins,
    so at exactly half the lower output is chosen."""
    members = F.array(*[F.struct(o.cast("double").alias("v"),
                                 (w if isinstance(w, Column) else F.lit(float(w))).alias("w"))
                        for o, w in zip(outputs, weights)])
    return weighted_median_of(members)


def weighted_median_of(members: Column) -> Column:
    """Weighted median of an ``array<struct<v: double, w: double>>`` column."""
    kept = F.array_sort(F.filter(members, lambda m: m["v"].isNotNull() & m["w"].isNotNull()))
    total = F.aggregate(kept, F.lit(0.0), lambda acc, m: acc + m["w"])
    start = F.struct(F.lit(0.0).alias("cum"), F.lit(None).cast("double").alias("ans"))
    walk = F.aggregate(
        kept, start,
        lambda acc, m: F.struct(
            (acc["cum"] + m["w"]).alias("cum"),
            F.coalesce(acc["ans"], F.when(acc["cum"] + m["w"] >= total / 2, m["v"])).alias("ans")))
    return walk["ans"]
