"""Whole jobs that start from the original file formats: CSV exports, a text file
of labelled messages and headerless numeric files.

Each job first exports its tables to such files under the work folder, then
computes everything from the files alone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larkspur.functions.hashing import seeded_hash
from larkspur.functions.text import clean_tokens
from larkspur.operators import logistic as L
from larkspur.operators import sales as S
from larkspur.operators.metrics import classification_metrics
from larkspur.operators.naive_bayes import WordCountBayes
from larkspur.operators.splits import exact_split, round_half_up_share
from larkspur.plans.logistic import lbfgs_weights
from larkspur.plans.text import SPLIT_SEED
from larkspur.session import fresh_path, materialize
from larkspur.sources import numeric as N
from larkspur.sources.messages import parse_labelled, read_numbered_text, read_sms_lines, write_lines
from larkspur.sources.retail import SCHEMAS, read_retail, write_csv

METRICS = ["n", "tp", "tn", "fp", "fn", "accuracy", "precision", "recall", "fscore"]


def sales_panel_from_csv(spark: SparkSession, base_dir: str) -> DataFrame:
    """Export the five retail tables as CSV, read the files back and build the
    monthly sales panel from them."""
    tables, folder = read_retail(spark, base_dir), fresh_path(spark, "csv_exports")
    for name in SCHEMAS:
        write_csv(getattr(tables, name), f"{folder}/{name}.csv")
    return S.monthly_sales(read_retail(spark, folder, "csv"))


def spam_study_from_text(spark: SparkSession, base_dir: str) -> DataFrame:
    """Export the labelled lines as text, read them back without any key, split
    them by content, and evaluate Naive Bayes on both splits."""
    path = fresh_path(spark, "message_lines")
    write_lines(read_sms_lines(spark, f"{base_dir.rstrip('/')}/sms_lines.parquet"), path)
    lines = read_numbered_text(spark, path).withColumn("h", seeded_hash(SPLIT_SEED, "number", "line"))
    split = exact_split(lines, "h", ["line", "number"], round_half_up_share(F.col("_n"), 8))
    # The position in the order of the split is each line's key from here on.
    data = materialize(parse_labelled(split, key_col="_pos", keep=("split",)).select(
        "line_no", "label", "split", clean_tokens(F.col("text")).alias("tokens")))
    model = WordCountBayes().fit(data.where(F.col("split") == "train"))
    return classification_metrics(model.transform(data, ["line_no", "label", "split"]), by=["split"]).select(
        "split", *METRICS)


def mail_filter_from_numbers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Export both mail tables as headerless numbers, read them back, fit the
    converged logistic regression and evaluate it on both files."""
    base, parts, width = base_dir.rstrip("/"), [], 0
    for split in ("train", "test"):
        path = fresh_path(spark, f"mail_{split}")
        width = N.write_numeric_csv(N.read_feature_table(spark, f"{base}/mail_{split}.parquet"), path)
        parts.append(N.design_matrix(N.read_numeric_csv(spark, path, width), split))
    data = materialize(parts[0].unionByName(parts[1]))
    weights = lbfgs_weights(data, width)
    scored = data.withColumn("prediction", (L.array_score(F.col("features"), weights) >= 0).cast("int"))
    return classification_metrics(scored, by=["split"]).select("split", *METRICS)
