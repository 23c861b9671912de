"""Jobs that export tables to files and work from those alone."""

from __future__ import annotations

import hashlib
import os
from collections import Counter

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from larkspur.plans import files, text
from larkspur.plans.logistic import design, lbfgs_weights
from larkspur.plans.sales import MONTHLY_SALES_SQL
from larkspur.sources import retail
from larkspur.sources.messages import read_labelled_text, read_numbered_text, write_lines
from oracle import assert_same, duckdb_over


@pytest.mark.parametrize("breaks", [True, False])
def test_csv_files_lose_nothing(spark, tmp_path, monkeypatch, breaks):
    monkeypatch.setattr(retail, "ROWS_PER_FILE", 4)
    # Made-up place names with everything that can go wrong in a CSV file.
    names = ["plain", "", None, " padded ", 'say "hi"', '"', '""', "a,b", "NA", "null", "back\\slash", "\\", "tab\t",
             "cr\rcr", "é漢", "#", "'", ","]
    names += ["two\nlines", '"\n"', "\n", "\r\n"] * breaks
    rows = [(f"{i}", None if i % 3 else "", "01000", name, names[-1 - i]) for i, name in enumerate(names)]
    table = spark.createDataFrame(rows, retail.BUYERS_SCHEMA).repartition(2)
    retail.write_csv(table, str(tmp_path / "buyers.csv"))
    assert retail._has_line_breaks(spark, str(tmp_path / "buyers.csv")) == breaks
    got = retail.read_table(spark, str(tmp_path / "buyers.csv"), retail.BUYERS_SCHEMA, "csv").collect()
    assert sorted(map(tuple, got), key=repr) == sorted(rows, key=repr)


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
def test_every_retail_table_survives_csv(spark, data_root, tmp_path, tables):
    given = retail.read_retail(spark, os.path.join(data_root, tables))
    for name, schema in retail.SCHEMAS.items():
        table, path = getattr(given, name), str(tmp_path / f"{name}.csv")
        retail.write_csv(table, path)
        again = retail.read_table(spark, path, schema, "csv")
        assert again.exceptAll(table).isEmpty() and again.count() == table.count(), name


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
def test_panel_from_csv_equals_the_panel(spark, data_root, tables):
    base = os.path.join(data_root, tables)
    assert assert_same(files.sales_panel_from_csv(spark, base), duckdb_over(base), MONTHLY_SALES_SQL)


def test_text_lines_end_at_line_feeds_only(spark, tmp_path):
    # Made-up messages with carriage returns, quotes and a line feed.
    lines = ["ham\tone\r", "ham\ttwo\rmore", 'spam\t"free', "ham\tbroken\nline", "ham\tone\r", "ham\t \x0b"]
    write_lines(spark.createDataFrame([(x,) for x in lines], "line string"), str(tmp_path / "lines"))
    expected = [x.replace("\n", " ") for x in lines]
    assert sorted(r["line"] for r in read_labelled_text(spark, str(tmp_path / "lines")).collect()) == sorted(expected)
    numbered = read_numbered_text(spark, str(tmp_path / "lines")).collect()
    assert Counter((r["line"], r["number"]) for r in numbered) == Counter(
        {(x, i + 1): 1 for x, n in Counter(expected).items() for i in range(n)})


def test_study_from_text_splits_by_content(spark, sf_tiny, monkeypatch):
    got = {r["split"]: r for r in files.spam_study_from_text(spark, sf_tiny).collect()}
    lines = [r["line"].replace("\n", " ") for r in spark.read.parquet(f"{sf_tiny}/sms_lines.parquet").collect()]
    copies = [(line, i + 1) for line, n in Counter(lines).items() for i in range(n)]
    place = lambda c: (int(hashlib.md5(f"200:{c[1]}:{c[0]}".encode()).hexdigest()[:15], 16), c)
    train = sorted(copies, key=place)[:(8 * len(lines) + 5) // 10]
    assert got["train"]["n"] == len(train) and got["test"]["n"] == len(lines) - len(train)
    spam = sum(line.split("\t")[0] != "ham" for line, _ in train)
    assert got["train"]["tp"] + got["train"]["fn"] == spam
    assert got["test"]["accuracy"] > 0.8
    assert {tuple(r) for r in got.values()} == {tuple(r) for r in files.spam_study_from_text(spark, sf_tiny).collect()}


def test_study_from_text_rejects_lines_without_a_tab(spark, tmp_path):
    rows = [(i, f"{'ham' if i % 2 else 'spam'}\tword{i}") for i in range(20)] + [(20, "no tab here")]
    spark.createDataFrame(rows, "line_no long, line string").write.parquet(str(tmp_path / "sms_lines.parquet"))
    with pytest.raises(PySparkException, match="without a tab"):
        files.spam_study_from_text(spark, str(tmp_path)).collect()


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
def test_mail_filter_from_files_equals_the_tables_filter(spark, data_root, tables):
    base = os.path.join(data_root, tables)
    got = {r["split"]: r for r in files.mail_filter_from_numbers(spark, base).collect()}
    data, width = design(spark, base)
    weights = lbfgs_weights(data, width)
    for split in ("train", "test"):
        hits = wrong = close = 0
        for row in data.where(F.col("split") == split).collect():
            z = sum(a * b for a, b in zip(row["features"], weights))
            hits, wrong = hits + ((z >= 0) == row["label"]), wrong + ((z >= 0) != row["label"])
            close += abs(z) < 1e-3
        own = got[split]
        assert own["n"] == hits + wrong and abs(own["tp"] + own["tn"] - hits) <= close


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
def test_leakage_counts_messages_seen_in_training(spark, data_root, tables):
    base = os.path.join(data_root, tables)
    assert assert_same(text.spam_repeat_leakage(spark, base), duckdb_over(base), text.SPAM_REPEAT_LEAKAGE_SQL) == 2
