"""Plan checks: the relational jobs stay inside the JVM (no Python UDF
operators) and read only the columns they use."""

from __future__ import annotations

import os

import pytest

from larkspur.plans import sales, text


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_sales_scans_read_only_used_columns(spark, sf_tiny):
    plan = _plan(sales.sales_fact(spark, sf_tiny))
    assert "freight_value" not in plan and "seller_id" not in plan
    assert "customer_city" not in plan and "product_weight_g" not in plan
