"""Plan shape: no Python on the data path, filters and projections reach
the scan, the latest-row choice limits groups before the shuffle, and no
cartesian product appears."""

from __future__ import annotations

import contextlib
import io
import os

import pytest

from strata import jobs
from strata.plans import refresh
from strata.sources.warehouse import Warehouse
from tests.conftest import data_dir


def plan_of(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="extended")
    return out.getvalue().split("== Physical Plan ==")[-1]


@pytest.mark.parametrize(
    "name",
    ["customers", "products", "sales", "demographics", "dim_customers", "dim_products", "fact_sales", "quality_report",
     "sales_by_category", "customer_lifetime_value", "fact_sales_as_of", "cohort_retention"],
)
def test_no_python_and_no_cartesian_product(spark, name):
    star = jobs.star_of(spark, data_dir("sf0.001"))
    # Loads are looked at before they are stored; reading a stored table is a plain scan.
    plan = plan_of(getattr(star, name) if hasattr(star, name) else getattr(jobs, name)(spark, data_dir("sf0.001")))
    for marker in ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert marker not in plan, marker


def test_latest_row_limits_groups_before_shuffle(spark):
    plan = plan_of(jobs.star_of(spark, data_dir("sf0.001")).customers)
    assert plan.count("WindowGroupLimit") == 2


def test_current_version_filter_reaches_the_stored_scan(spark, scratch):
    store = Warehouse(spark, os.path.join(scratch, "wh"))
    refresh.warehouse_refresh(spark, data_dir("sf0.001"), store)
    star = refresh.silver_star(store)
    from strata.plans import gold

    plan = plan_of(gold.product_rows(star.products, star.categories))
    assert "PushedFilters: [IsNull(prd_end_dt)]" in plan


def test_reports_read_only_the_columns_they_use(spark, scratch):
    store = Warehouse(spark, os.path.join(scratch, "wh"))
    refresh.warehouse_refresh(spark, data_dir("sf0.001"), store)
    fact = store.read("gold", "fact_sales")
    from strata.plans import reports

    plan = plan_of(reports.shipping_lead_times(fact))
    assert "ReadSchema: struct<order_date:date,ship_date:date,due_date:date>" in plan
