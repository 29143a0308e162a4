"""How revenue changes from raw sales lines to the published fact, month by month."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.functions.cleanse import repair_sales
from strata.functions.dates import parse_int_date
from strata.operators.joins import flag_candidates
from strata.operators.parts import in_parts
from strata.plans.gold import with_star
from strata.sources.warehouse import Warehouse

MONEY = "decimal(28,4)"


def _month(date: Column) -> Column:
    return F.trunc(date, "month").alias("order_month")


def repeated_rows(rows: DataFrame) -> DataFrame:
    """Each row that comes more than once, with ``_n``, how often. NULLs are equal.

    Only the rows' hashes are shuffled, and then the few rows whose hash repeats.
    """
    digest = F.xxhash64(*rows.columns)
    hashes = in_parts(rows.select(digest.alias("_hash")), rows.count(), "_hash")
    repeated = hashes.groupBy("_hash").agg(F.count(F.lit(1)).alias("_n")).where("_n > 1").select("_hash")
    candidates = flag_candidates(rows, digest, repeated, "_maybe").where("_maybe")
    return candidates.groupBy(*rows.columns).agg(F.count(F.lit(1)).alias("_n")).where("_n > 1")


def reconcile_revenue(store: Warehouse) -> DataFrame:
    """Explain the stored fact's revenue by the stored Bronze and Silver lines.

    One row per month of the cleaned order date, and one for undated lines.
    raw_revenue + repair_effect + fan_out_effect = gold_revenue. ``repeat_revenue`` is
    that of surplus copies of equal lines, ``orphan_revenue`` that of fact rows
    without product or customer. NULL amounts count as 0. All three layers must come
    from one refresh. Each layer is summed by month before the layers meet.
    """
    raw = store.read("bronze", "crm_sales_info")
    repaired = repair_sales("sls_sales", "sls_quantity", "sls_price")
    month = _month(parse_int_date("sls_order_dt"))
    orphan = F.col("product_key").isNull() | F.col("customer_key").isNull()
    sold = F.col("sales_amount")
    layers = [
        raw.select(month, F.col("sls_sales").alias("raw")),
        repeated_rows(raw).select(month, ((F.col("_n") - 1) * repaired).alias("repeat")),
        store.read("silver", "crm_sales_info").select(_month(F.col("sls_order_dt")), F.col("sls_sales").alias("cleaned")),
        store.read("gold", "fact_sales").select(_month(F.col("order_date")), sold.alias("gold"), F.when(orphan, sold).alias("orphan")),
    ]
    sums = [
        df.groupBy("order_month").agg(*[F.sum(F.col(c).cast(MONEY)).cast(MONEY).alias(c) for c in df.columns[1:]]) for df in layers
    ]
    both = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), sums)
    names = ["raw", "cleaned", "gold", "repeat", "orphan"]
    months = both.groupBy("order_month").agg(*[F.coalesce(F.sum(c), F.lit(0)).cast(MONEY).alias(c) for c in names])
    return months.select(
        "order_month",
        F.col("raw").alias("raw_revenue"),
        (F.col("cleaned") - F.col("raw")).cast(MONEY).alias("repair_effect"),
        (F.col("gold") - F.col("cleaned")).cast(MONEY).alias("fan_out_effect"),
        F.col("gold").alias("gold_revenue"),
        F.col("repeat").alias("repeat_revenue"),
        F.col("orphan").alias("orphan_revenue"),
    )


# Reference SQL (DuckDB) over the raw feeds. Copies are numbered here, and each layer is summed on its own.
RECONCILE_REVENUE_SQL = with_star(
    """
WITH lines AS (
  SELECT r.sls_sales AS raw, s.sls_sales AS cleaned, date_trunc('month', s.sls_order_dt)::DATE AS m,
         row_number() OVER (PARTITION BY r.sls_ord_num, r.sls_prd_key, r.sls_cust_id, r.sls_order_dt, r.sls_ship_dt,
                            r.sls_due_dt, r.sls_sales, r.sls_quantity, r.sls_price) AS copy
  FROM (SELECT *, row_number() OVER () AS i FROM crm_sales_info) r
  POSITIONAL JOIN silver_sales s
), before AS (
  SELECT m, sum(coalesce(raw, 0)) AS raw, sum(coalesce(cleaned, 0)) AS cleaned,
         sum(CASE WHEN copy > 1 THEN coalesce(cleaned, 0) ELSE 0 END) AS repeats
  FROM lines GROUP BY m
), after AS (
  SELECT date_trunc('month', order_date)::DATE AS m, sum(coalesce(sales_amount, 0)) AS gold,
         sum(CASE WHEN product_key IS NULL OR customer_key IS NULL THEN coalesce(sales_amount, 0) ELSE 0 END) AS orphans
  FROM fact_sales GROUP BY 1
)
SELECT before.m AS order_month, raw::DECIMAL(28,4) AS raw_revenue, (cleaned - raw)::DECIMAL(28,4) AS repair_effect,
       (gold - cleaned)::DECIMAL(28,4) AS fan_out_effect, gold::DECIMAL(28,4) AS gold_revenue,
       repeats::DECIMAL(28,4) AS repeat_revenue, orphans::DECIMAL(28,4) AS orphan_revenue
FROM before JOIN after ON before.m IS NOT DISTINCT FROM after.m
"""
)
