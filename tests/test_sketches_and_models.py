"""Approximate answers stay within their stated bounds of the exact answer;
models beat simple baselines on held-out data."""

from __future__ import annotations

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from strata import jobs
from strata.plans import reports, sketches
from tests.conftest import data_dir


@pytest.fixture(scope="module")
def star(spark):
    return jobs.star_of(spark, data_dir("sf0.01"))


def test_distinct_customers_within_five_percent(star):
    approx = {r.order_month: r for r in sketches.approx_distinct_customers_by_month(star.fact_sales).collect()}
    exact = {r.order_month: r for r in reports.sales_by_month(star.fact_sales).collect()}
    assert approx.keys() == exact.keys()
    for month, row in exact.items():
        est = approx[month]
        assert est.lines == row.lines
        assert abs(est.approx_customers - row.customers) <= 0.05 * row.customers
        if row.customers > 0:
            assert est.approx_customers >= 1


def test_quantiles_within_rank_error(star):
    sales = star.sales_with("category")
    got = {r.category: r for r in sketches.approx_sales_quantiles_by_category(sales).collect()}
    rows = sales.filter(F.col("sales_amount").isNotNull())
    values = {}
    for r in rows.select("category", "sales_amount").collect():
        values.setdefault(r.category, []).append(r.sales_amount)
    assert got.keys() == values.keys()
    for cat, vals in values.items():
        vals.sort()
        n = len(vals)
        assert got[cat].lines == n
        for q, v in ((0.5, got[cat].p50), (0.9, got[cat].p90), (0.99, got[cat].p99)):
            target = math.ceil(q * n)
            lo, hi = max(1, math.floor(target - 0.01 * n)), min(n, math.ceil(target + 0.01 * n))
            assert v in vals[lo - 1 : hi], (cat, q)


def test_heavy_hitters(star):
    lines = star.sales.filter(F.col("sls_prd_key").isNotNull())
    n = lines.count()
    exact = {r.sls_prd_key: r["count"] for r in lines.groupBy("sls_prd_key").count().collect()}
    got = {r.product_number: r.estimated_lines for r in sketches.approx_top_products(star.sales).collect()}
    for product, c in exact.items():
        if c >= 0.01 * n:
            assert product in got
        if c < 0.009 * n:
            assert product not in got
    for product, est in got.items():
        assert abs(est - exact[product]) <= 0.001 * n
