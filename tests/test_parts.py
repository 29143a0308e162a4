"""Work is dealt out by the number of rows, and gives the same totals however it is dealt."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from strata.operators import parts
from strata.operators.keys import flag_missing
from strata.plans import reports



@pytest.fixture()
def fact(spark):
    """Made-up sales: one very frequent customer, orders of several customers and months, and missing values."""
    n = F.col("id")
    return spark.range(900).select(
        F.when(n % 50 > 0, F.concat(F.lit("o"), (n / 3).cast("int") % 200)).alias("order_number"),
        (n % 7).alias("product_key"),
        F.when(n % 3 == 0, 1).when(n % 11 > 0, n % 40).alias("customer_key"),
        F.when(n % 13 > 0, F.date_add(F.lit("2024-01-01").cast("date"), (n % 90).cast("int"))).alias("order_date"),
        F.when(n % 17 > 0, n).cast("decimal(18,4)").alias("sales_amount"),
        F.when(n % 19 > 0, n % 5).cast("int").alias("quantity"),
        F.when(n % 5 > 0, F.concat(F.lit("c"), n % 4)).alias("country"),
        F.when(n % 4 > 0, F.lit("Female")).alias("gender"),
        F.when(n % 6 > 0, F.lit("Single")).alias("marital_status"),
        F.date_add(F.lit("1960-01-01").cast("date"), (n * 20).cast("int")).alias("birthdate"),
    )


@pytest.fixture()
def small_parts(monkeypatch):
    monkeypatch.setattr(parts.in_parts, "__kwdefaults__", {"rows_per_part": 20})


def deals(df) -> int:
    """How often a plan deals rows out by their number."""
    return df._jdf.queryExecution().optimizedPlan().toString().count("RepartitionByExpression")


def test_groups_count_orders_and_customers_once(spark, fact, small_parts):
    got = reports.group_totals(fact, {"country": F.col("country")})
    want = fact.groupBy("country").agg(
        F.count(F.lit(1)), F.count_distinct("order_number"), F.count_distinct("customer_key"), F.sum("quantity"),
        F.sum("sales_amount").cast("decimal(28,4)"),
    )
    assert deals(got) == 1
    assert sorted(map(tuple, got.collect()), key=repr) == sorted(map(tuple, want.collect()), key=repr)


def test_missing_keys_are_found_without_moving_rows(spark):
    rows = spark.createDataFrame([(k,) for k in (None, 1, 2, 2, 5, 999_999, 1_000_000, 1_000_001, -3)], "k long")
    dim = spark.createDataFrame([(k,) for k in (None, 1, 2, 2, 3, 999_999, 1_000_000, -3)], "k long")
    want = [(None, True), (-3, False), (1, False), (2, False), (2, False), (5, True), (999_999, False), (1_000_000, False), (1_000_001, True)]
    for most in (100, 1):
        got = flag_missing(rows, "k", dim, "missing", max_runs=most)
        assert sorted(map(tuple, got.collect()), key=lambda r: (r[0] is not None, r[0] or 0)) == want
    plan = flag_missing(rows, "k", dim, "missing")._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
