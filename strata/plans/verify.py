"""Verification of the published star: counts, join coverage, samples."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from strata.plans import gold
from strata.plans.star import Star


def verify_row_counts(star: Star) -> DataFrame:
    """(view_name, row_count) for the three Gold tables."""
    frames = [
        df.agg(F.count(F.lit(1)).cast("bigint").alias("row_count")).select(F.lit(name).alias("view_name"), "row_count")
        for name, df in (
            ("dim_customers", star.dim_customers),
            ("dim_products", star.dim_products),
            ("fact_sales", star.fact_sales),
        )
    ]
    return reduce(DataFrame.unionByName, frames)


def verify_join_coverage(star: Star) -> DataFrame:
    """Silver sales left-joined to both dimensions by natural key, exactly as
    the fact is built: joined rows, and those that found each dimension."""
    joined = gold.fact_sales(star.sales, star.dim_products, star.dim_customers)
    return joined.agg(
        F.count(F.lit(1)).cast("bigint").alias("total_sales"),
        F.count("product_key").cast("bigint").alias("matched_products"),
        F.count("customer_key").cast("bigint").alias("matched_customers"),
    )


def verify_missing_keys(fact: DataFrame) -> DataFrame:
    """Fact rows lacking a customer key and lacking a product key; NULL on an
    empty fact, as a SQL SUM is."""
    return fact.agg(
        F.sum(F.when(F.col("customer_key").isNull(), 1).otherwise(0)).cast("bigint").alias("missing_customer_keys"),
        F.sum(F.when(F.col("product_key").isNull(), 1).otherwise(0)).cast("bigint").alias("missing_product_keys"),
    )


def _first_rows(rows: DataFrame, order: list[str], key: str, n: int) -> DataFrame:
    """The n rows that a dense numbering by ``order`` puts first, with their numbers: a top-n, not a full sort."""
    order_by = [F.col(c).asc_nulls_last() for c in order]
    first = rows.orderBy(*order_by).limit(n)
    return first.withColumn(key, F.row_number().over(Window.partitionBy(F.lit(0)).orderBy(*order_by)).cast("bigint"))


def first_customers(star: Star, n: int = 5) -> DataFrame:
    """The customer dimension rows with keys 1..n, without numbering the others."""
    rows = gold.customer_rows(star.customers, star.demographics, star.locations)
    columns = gold.DIM_CUSTOMER_COLUMNS
    return _first_rows(rows, columns, "customer_key", n).select("customer_key", *columns)


def first_products(star: Star, n: int = 5) -> DataFrame:
    """The product dimension rows with keys 1..n, without numbering the others."""
    rows = gold.product_rows(star.products, star.categories)
    return _first_rows(rows, gold.PRODUCT_KEY_ORDER, "product_key", n).select("product_key", *gold.DIM_PRODUCT_COLUMNS)


def sample_latest_sales(fact: DataFrame, n: int = 5) -> DataFrame:
    """The n fact rows with the latest order dates, undated rows first; ties
    by the other fact columns ascending, NULLs last. Planned as a per-task
    top-n followed by a merge of n rows per task."""
    order = [F.col("order_date").desc_nulls_first()] + [
        F.col(c).asc_nulls_last() for c in gold.FACT_COLUMNS if c != "order_date"
    ]
    return fact.orderBy(*order).limit(n)


# Reference SQL (DuckDB) over the raw feeds.
VERIFY_ROW_COUNTS_SQL = gold.with_star(
    "SELECT 'dim_customers' AS view_name, count(*)::BIGINT AS row_count FROM dim_customers"
    " UNION ALL SELECT 'dim_products', count(*)::BIGINT FROM dim_products"
    " UNION ALL SELECT 'fact_sales', count(*)::BIGINT FROM fact_sales"
)
VERIFY_JOIN_COVERAGE_SQL = gold.with_star(
    "SELECT count(*)::BIGINT AS total_sales, count(pr.product_key)::BIGINT AS matched_products,"
    " count(cu.customer_key)::BIGINT AS matched_customers FROM silver_sales sd"
    " LEFT JOIN dim_products pr ON sd.sls_prd_key = pr.product_number"
    " LEFT JOIN dim_customers cu ON sd.sls_cust_id = cu.customer_id"
)
VERIFY_MISSING_KEYS_SQL = gold.with_star(
    "SELECT sum(CASE WHEN customer_key IS NULL THEN 1 ELSE 0 END)::BIGINT AS missing_customer_keys,"
    " sum(CASE WHEN product_key IS NULL THEN 1 ELSE 0 END)::BIGINT AS missing_product_keys FROM fact_sales"
)
SAMPLE_CUSTOMERS_SQL = gold.with_star("SELECT * FROM dim_customers ORDER BY customer_key LIMIT 5")
SAMPLE_PRODUCTS_SQL = gold.with_star("SELECT * FROM dim_products ORDER BY product_key LIMIT 5")
SAMPLE_LATEST_SALES_SQL = gold.with_star(
    "SELECT * FROM fact_sales ORDER BY order_date DESC NULLS FIRST, order_number ASC NULLS LAST,"
    " product_key ASC NULLS LAST, customer_key ASC NULLS LAST, ship_date ASC NULLS LAST,"
    " due_date ASC NULLS LAST, sales_amount ASC NULLS LAST, quantity ASC NULLS LAST, price ASC NULLS LAST LIMIT 5"
)
