from __future__ import annotations

import os

from pyspark.sql import functions as F

from larkspur.sources.messages import parse_labelled, read_labelled_text
from larkspur.sources.numeric import design_matrix, read_numeric_csv


def rows(df):
    return sorted(map(str, df.collect()))


def test_text_file_gives_the_lines_with_unique_stable_keys(spark, tmp_path):
    """Made-up messages, with repeats and an empty one."""
    lines = ["ham\thello there", "spam\twin now", "ham\t"] + ["ham\tok"] * 9000
    (tmp_path / "a.txt").write_text("\n".join(lines) + "\n")
    whole = read_labelled_text(spark, str(tmp_path / "a.txt"))
    assert sorted(r["line"] for r in whole.collect()) == sorted(lines)
    assert whole.select("line_no").distinct().count() == len(lines)
    parts = tmp_path / "parts"
    spark.createDataFrame([(x,) for x in reversed(lines)], "value string").repartition(7).write.text(str(parts))
    assert rows(read_labelled_text(spark, str(parts))) == rows(whole)
    assert parse_labelled(whole).where(F.col("label") == 1).count() == 1


def test_numeric_csv_gives_the_design_matrix_of_the_table(spark, sf_tiny, tmp_path):
    table = spark.read.parquet(os.path.join(sf_tiny, "mail_train.parquet"))
    table.drop("row_id").write.csv(str(tmp_path / "mail"))
    read = read_numeric_csv(spark, str(tmp_path / "mail"), len(table.columns) - 1)
    assert read.select("row_id").distinct().count() == table.count()
    assert (rows(design_matrix(read, "train").select("features", "label"))
            == rows(design_matrix(table, "train").select("features", "label")))
