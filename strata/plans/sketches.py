"""Approximate answers with stated error bounds, from Spark's sketches."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.plans.reports import month_of


def approx_distinct_customers_by_month(fact: DataFrame, rsd: float = 0.005) -> DataFrame:
    """Exact lines and a HyperLogLog++ estimate of distinct customers per order
    month. ``rsd`` is the relative standard deviation; the default keeps the
    estimate well within 5% of the exact count. The sketch is deterministic."""
    estimate = F.approx_count_distinct("customer_key", rsd).cast("double")
    has_customer = F.max(F.col("customer_key").isNotNull())
    return (
        fact.filter(F.col("order_date").isNotNull())
        .groupBy(month_of("order_date").alias("order_month"))
        .agg(
            F.count(F.lit(1)).cast("bigint").alias("lines"),
            F.when(has_customer, F.greatest(estimate, F.lit(1.0))).otherwise(F.lit(0.0)).alias("approx_customers"),
        )
    )


def approx_sales_quantiles_by_category(fact: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Median, 90th and 99th percentile of sales amount per category from a
    Greenwald-Khanna summary: each value is one of the group's own, and its
    rank is within n/accuracy of the exact rank."""
    rows = fact.filter(F.col("sales_amount").isNotNull())
    q = F.percentile_approx("sales_amount", [0.5, 0.9, 0.99], accuracy)
    return (
        rows.groupBy("category")
        .agg(F.count(F.lit(1)).cast("bigint").alias("lines"), q.alias("_q"))
        .select(
            "category",
            "lines",
            F.col("_q")[0].cast("decimal(18,4)").alias("p50"),
            F.col("_q")[1].cast("decimal(18,4)").alias("p90"),
            F.col("_q")[2].cast("decimal(18,4)").alias("p99"),
        )
    )


def approx_top_products(sales: DataFrame, support: float = 0.01) -> DataFrame:
    """Products holding at least ``support`` of all sales lines, with estimated line counts.

    One pass over the lines fills a frequent-items sketch in each task; merged
    sketches stay as small. An estimate is never below the real count and at most
    2.1% of the ``support`` threshold above it, so no such product is missed.
    """
    # With m counters, estimates are at most 3.5 / m of all lines too high; m is tracked / 0.75 or more.
    tracked, listed = math.ceil(125 / support), math.ceil(2 / support)
    top = F.call_function("approx_top_k", "sls_prd_key", F.lit(listed), F.lit(tracked))
    lines = sales.filter(F.col("sls_prd_key").isNotNull())
    found = lines.agg(top.alias("top"), F.count(F.lit(1)).alias("n")).select(F.inline("top"), "n")
    return found.filter(F.col("count") >= F.lit(support) * F.col("n")).select(
        F.col("item").alias("product_number"), F.col("count").alias("estimated_lines")
    )
