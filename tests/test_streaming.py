from __future__ import annotations

import os
import shutil
import tempfile

import pytest
from pyspark.sql import functions as F

from larkspur.plans import sales, text
from larkspur.streaming import jobs as J
from oracle import assert_same, duckdb_over

SQL_CASES = [
    (J.monthly_sales_stream, sales.MONTHLY_SALES_SQL),
    (J.purchases_current, J.PURCHASES_CURRENT_SQL),
    (J.inbox_scoring_stream, text.INBOX_CLASSIFICATION_SQL),
    (J.term_counts_stream, J.TERM_COUNTS_STREAM_SQL),
]


@pytest.mark.parametrize("job,sql", SQL_CASES, ids=[j.__name__ for j, _ in SQL_CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_stream_result_matches_sql(spark, data_root, job, sql, folder):
    base = os.path.join(data_root, folder)
    assert_same(job(spark, base), duckdb_over(base), sql)


def test_monthly_stream_resumes_without_double_counting(spark, sf_small):
    """Split the lines into files, stop after the first micro-batch, resume
    from the checkpoint, and compare with the batch panel."""
    from larkspur.sources.retail import ORDER_LINES_SCHEMA, read_retail

    scratch = tempfile.mkdtemp(prefix="larkspur-stream-test-")
    source = os.path.join(scratch, "lines")
    lines = spark.read.parquet(os.path.join(sf_small, "order_lines.parquet"))
    # Reverse arrival order: the latest-ingested lines come first.
    lines.orderBy(F.desc("ingested_at")).repartition(4).write.parquet(source)
    t = read_retail(spark, sf_small)
    table, checkpoint = os.path.join(scratch, "table"), os.path.join(scratch, "checkpoint")
    stream = J.read_stream(spark, source, ORDER_LINES_SCHEMA, 1)
    J._run(J.start_monthly_sales(stream, t, table, checkpoint, available_now=False))
    first = spark.read.parquet(table).select("batch").distinct().count()
    assert first == 1
    stream = J.read_stream(spark, source, ORDER_LINES_SCHEMA, 1)
    J._run(J.start_monthly_sales(stream, t, table, checkpoint, available_now=True))
    got = J.read_current(spark, table, sales.S.PANEL_KEYS, ["monthly_sales"])
    expected = sales.S.monthly_sales(t, exact=True)
    assert got.exceptAll(expected).count() == 0 and expected.exceptAll(got).count() == 0
    shutil.rmtree(scratch)


STATEFUL = [
    (J.monthly_sales_stream, "order_lines", sales.MONTHLY_SALES_SQL),
    (J.purchases_current, "purchases", J.PURCHASES_CURRENT_SQL),
    (J.inbox_scoring_stream, "inbox_messages", text.INBOX_CLASSIFICATION_SQL),
    (J.term_counts_stream, "sms_lines", J.TERM_COUNTS_STREAM_SQL),
]


@pytest.mark.parametrize("job,table,sql", STATEFUL, ids=[j.__name__ for j, _, _ in STATEFUL])
def test_job_resumes_with_rows_that_arrive_later(spark, sf_tiny, tmp_path, job, table, sql):
    """Half of the streamed table is there at the first call, the rest at the second."""
    base = tmp_path / "tables"
    base.mkdir()
    for name in os.listdir(sf_tiny):
        if name != f"{table}.parquet":
            os.symlink(os.path.join(sf_tiny, name), base / name)
    rows = spark.read.parquet(os.path.join(sf_tiny, f"{table}.parquet"))
    late = F.pmod(F.xxhash64(*rows.columns), F.lit(2)) == 1
    arriving = str(base / f"{table}.parquet")
    rows.where(~late).write.parquet(arriving)
    state = str(tmp_path / "state")
    job(spark, str(base), state).count()
    rows.where(late).write.mode("append").parquet(arriving)
    got = job(spark, str(base), state)
    batches = spark.read.parquet(*[str(p) for p in (tmp_path / "state").glob("*/table")])
    assert batches.select("batch").distinct().count() >= 2
    assert_same(got, duckdb_over(sf_tiny), sql)
