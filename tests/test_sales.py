from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from larkspur.plans import sales as P
from oracle import assert_same, duckdb_over

SQL_CASES = [
    (P.sales_fact, P.SALES_FACT_SQL),
    (P.monthly_sales, P.MONTHLY_SALES_SQL),
    (P.sales_join_losses, P.SALES_JOIN_LOSSES_SQL),
    (P.sales_cardinality, P.SALES_CARDINALITY_SQL),
    (P.state_distinct_totals, P.STATE_DISTINCT_TOTALS_SQL),
    (P.category_distinct_prices, P.CATEGORY_DISTINCT_PRICES_SQL),
    (P.top_states, P.TOP_STATES_SQL),
    (P.top_states_by_revenue, P.TOP_STATES_BY_REVENUE_SQL),
    (P.top_categories, P.TOP_CATEGORIES_SQL),
    (P.top_categories_by_revenue, P.TOP_CATEGORIES_BY_REVENUE_SQL),
    (P.top_category_shares, P.TOP_CATEGORY_SHARES_SQL),
    (P.sales_chart_figures, P.SALES_CHART_FIGURES_SQL),
    (P.sales_double_count_audit, P.SALES_DOUBLE_COUNT_AUDIT_SQL),
    (P.sales_late_arrivals, P.SALES_LATE_ARRIVALS_SQL),
]


@pytest.mark.parametrize("job,sql", SQL_CASES, ids=[j.__name__ for j, _ in SQL_CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_sales_job_matches_sql(spark, data_root, job, sql, folder):
    base = os.path.join(data_root, folder)
    assert_same(job(spark, base), duckdb_over(base), sql)


@pytest.mark.parametrize("job,exact", [(P.state_distinct_totals_approx, P.state_distinct_totals),
                                       (P.category_distinct_prices_approx,
                                        P.category_distinct_prices)])
def test_approx_distinct_within_five_percent(spark, sf_small, job, exact):
    key = job(spark, sf_small).columns[0]
    joined = job(spark, sf_small).join(exact(spark, sf_small).withColumnRenamed("n_distinct", "x"), key)
    worst = joined.select(F.max(F.abs(F.col("n_distinct") - F.col("x")) / F.col("x"))).first()[0]
    assert worst <= 0.05


def test_panel_total_equals_fact_prices(spark, sf_small):
    fact = P.sales_fact(spark, sf_small).where(F.col("customer_state").isNotNull())
    fact_total = fact.select(F.sum(F.col("price").cast("decimal(18,2)"))).first()[0]
    panel_total = (P.monthly_sales(spark, sf_small)
                   .select(F.sum(F.col("monthly_sales").cast("decimal(18,2)"))).first()[0])
    assert fact_total == panel_total


def test_join_losses_cover_every_line(spark, sf_small):
    losses = P.sales_join_losses(spark, sf_small)
    lines = spark.read.parquet(os.path.join(sf_small, "order_lines.parquet")).count()
    assert losses.count() == 6
    assert losses.select(F.sum("lines")).first()[0] == lines
