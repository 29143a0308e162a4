"""Data-quality checks over the three layers, and the one-pass report.

A check counts the rows where its condition is true (three-valued logic: a
condition that is NULL does not count). Checks on the same table are computed
in a single aggregation over that table, then unpivoted to one row per check.
Identity checks (a key that is NULL or repeated) aggregate per key first, with
map-side partial counts, so a hot key costs one row per map task.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.functions.cleanse import norm
from strata.functions.dates import DAY_FIRST, parse_date_text
from strata.operators.keys import flag_missing
from strata.plans.gold import with_star
from strata.plans.star import Star

ERROR_COUNT = "error_count"
ROW_COUNT = "row_count"


@dataclass(frozen=True)
class Check:
    """A named check: the table it reads and how it counts.

    ``condition`` counts rows where it is true; ``identity_key`` counts rows
    whose key is NULL or repeated; ``row_count`` counts all rows; ``custom``
    builds a one-row, one-column DataFrame itself.
    """

    name: str
    object: str
    table: str
    kind: str = ERROR_COUNT
    condition: Callable[[], Column] | None = None
    identity_key: str | None = None
    custom: Callable[[Star], DataFrame] | None = None


def _outer_spaces(c: str) -> Column:
    return F.col(c) != F.trim(F.col(c))


def _not_in(c: str, codes: list[str]) -> Column:
    return ~norm(c).isin(*codes)


def _bronze_product_dates() -> Column:
    return parse_date_text("prd_start_dt", DAY_FIRST) > parse_date_text("prd_end_dt", DAY_FIRST)


def _bronze_order_date() -> Column:
    d = F.col("sls_order_dt")
    return (
        d.isNull()
        | (d <= 0)
        | (F.length(d.cast("string")) != 8)
        | (d > F.lit(20500101))
        | (d < F.lit(19000101))
    )


def _bronze_sales_math() -> Column:
    s, q, p = (F.col(c).cast("bigint") for c in ("sls_sales", "sls_quantity", "sls_price"))
    return (
        s.isNull() | q.isNull() | p.isNull() | (s <= 0) | (q <= 0) | (p <= 0) | (s != q * F.abs(p))
    )


def _not_normalised(c: str) -> Column:
    return F.col(c) != norm(c)


def _orphans(star: Star) -> DataFrame:
    return _count_frame(orphan_flags(star.fact_sales, star.dim_products, star.dim_customers).filter(
        F.col("missing_product") | F.col("missing_customer")
    ))


def _count_frame(df: DataFrame) -> DataFrame:
    return df.agg(F.count(F.lit(1)).alias("v"))


def _null_keys(star: Star) -> DataFrame:
    fact = star.fact_sales
    return fact.agg(
        (
            F.sum(F.when(F.col("customer_key").isNull(), 1).otherwise(0))
            + F.sum(F.when(F.col("product_key").isNull(), 1).otherwise(0))
        )
        .cast("bigint")
        .alias("v")
    )


B_CUST, B_PRD, B_SALES = "Bronze.crm_cust_info", "Bronze.crm_prd_info", "Bronze.crm_sales_info"
S_CUST, S_PRD, S_SALES = "Silver.crm_cust_info", "Silver.crm_prd_info", "Silver.crm_sales_info"

CHECKS: list[Check] = [
    Check("dq_bronze_customer_id", B_CUST, "bronze.crm_cust_info", identity_key="cst_id"),
    Check("dq_bronze_first_name", B_CUST, "bronze.crm_cust_info", condition=lambda: _outer_spaces("cst_firstname")),
    Check("dq_bronze_crm_gender", B_CUST, "bronze.crm_cust_info", condition=lambda: _not_in("cst_gndr", ["M", "F"])),
    Check("dq_bronze_product_name", B_PRD, "bronze.crm_prd_info", condition=lambda: _outer_spaces("prd_nm")),
    Check(
        "dq_bronze_product_line",
        B_PRD,
        "bronze.crm_prd_info",
        condition=lambda: _not_in("prd_line", ["M", "R", "S", "T"]),
    ),
    Check(
        "dq_bronze_product_cost",
        B_PRD,
        "bronze.crm_prd_info",
        condition=lambda: F.col("prd_cost").isNull() | (F.col("prd_cost").cast("decimal(38,4)") < 0),
    ),
    Check("dq_bronze_product_dates", B_PRD, "bronze.crm_prd_info", condition=_bronze_product_dates),
    Check("dq_bronze_order_date", B_SALES, "bronze.crm_sales_info", condition=_bronze_order_date),
    Check("dq_bronze_sales_math", B_SALES, "bronze.crm_sales_info", condition=_bronze_sales_math),
    Check(
        "dq_bronze_erp_gender",
        "Bronze.erp_cust_az12",
        "bronze.erp_cust_az12",
        condition=lambda: _not_in("gen", ["M", "F", "MALE", "FEMALE"]),
    ),
    Check(
        "dq_bronze_country",
        "Bronze.erp_loc_a101",
        "bronze.erp_loc_a101",
        condition=lambda: F.col("cntry").isNull() | (F.trim(F.col("cntry")) == F.lit("")),
    ),
    Check(
        "dq_bronze_category",
        "Bronze.erp_px_cat_g1v2",
        "bronze.erp_px_cat_g1v2",
        condition=lambda: _outer_spaces("cat") | _outer_spaces("subcat") | _outer_spaces("maintenance"),
    ),
    Check("dq_silver_customer_id", S_CUST, "silver.crm_cust_info", identity_key="cst_id"),
    Check(
        "dq_silver_create_date", S_CUST, "silver.crm_cust_info", condition=lambda: F.col("cst_create_date").isNull()
    ),
    Check("dq_silver_product_id", S_PRD, "silver.crm_prd_info", identity_key="prd_id"),
    Check("dq_silver_product_cost", S_PRD, "silver.crm_prd_info", condition=lambda: F.col("prd_cost") < 0),
    Check(
        "dq_silver_product_dates",
        S_PRD,
        "silver.crm_prd_info",
        condition=lambda: F.col("prd_start_dt") > F.col("prd_end_dt"),
    ),
    Check("dq_silver_order_number", S_SALES, "silver.crm_sales_info", identity_key="sls_ord_num"),
    Check(
        "dq_silver_sales_positive",
        S_SALES,
        "silver.crm_sales_info",
        condition=lambda: (F.col("sls_sales") <= 0) | (F.col("sls_quantity") <= 0) | (F.col("sls_price") <= 0),
    ),
    Check(
        "dq_silver_birthdate", "Silver.erp_cust_az12", "silver.erp_cust_az12", condition=lambda: F.col("bdate").isNull()
    ),
    Check(
        "dq_silver_country",
        "Silver.erp_loc_a101",
        "silver.erp_loc_a101",
        condition=lambda: F.col("cntry") == F.lit("N/A"),
    ),
    Check(
        "dq_silver_category",
        "Silver.erp_px_cat_g1v2",
        "silver.erp_px_cat_g1v2",
        condition=lambda: _not_normalised("cat") | _not_normalised("subcat") | _not_normalised("maintenance"),
    ),
    Check("dq_gold_customer_rows", "Gold.dim_customers", "gold.dim_customers", kind=ROW_COUNT),
    Check("dq_gold_product_rows", "Gold.dim_products", "gold.dim_products", kind=ROW_COUNT),
    Check("dq_gold_sales_rows", "Gold.fact_sales", "gold.fact_sales", kind=ROW_COUNT),
    Check("dq_gold_orphans", "Gold.fact_sales", "gold.fact_sales", custom=_orphans),
    Check("dq_gold_null_keys", "Gold.fact_sales", "gold.fact_sales", custom=_null_keys),
]
CHECKS_BY_NAME = {c.name: c for c in CHECKS}


def layer_table(star: Star, table: str) -> DataFrame:
    """The table of a qualified layer name; builds nothing that it doesn't depend on."""
    layer, name = table.split(".")
    if layer == "bronze":
        return star.raw[name]
    return star.silver_table(name) if layer == "silver" else getattr(star, name)


def identity_errors(df: DataFrame, key: str) -> DataFrame:
    """Rows whose key is NULL or occurs more than once (every copy counts)."""
    per_key = df.groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
    return per_key.agg(
        F.coalesce(F.sum(F.when(F.col(key).isNull() | (F.col("_n") > 1), F.col("_n"))), F.lit(0))
        .cast("bigint")
        .alias("v")
    )


FACT_CHECKS = ("dq_gold_sales_rows", "dq_gold_orphans", "dq_gold_null_keys")


def _fact_checks_frame(star: Star, names: list[str]) -> DataFrame:
    """The fact's row count, orphans and NULL keys in a single pass over the
    fact rows flagged against both dimensions."""
    flagged = orphan_flags(star.fact_sales, star.dim_products, star.dim_customers)
    exprs = {
        "dq_gold_sales_rows": F.count(F.lit(1)),
        "dq_gold_orphans": F.count_if(F.col("missing_product") | F.col("missing_customer")),
        "dq_gold_null_keys": F.sum(F.when(F.col("customer_key").isNull(), 1).otherwise(0))
        + F.sum(F.when(F.col("product_key").isNull(), 1).otherwise(0)),
    }
    one = flagged.agg(*[exprs[n].cast("bigint").alias(n) for n in names])
    return one.unpivot([], names, "check_name", "count_value")


def _check_frames(star: Star, checks: list[Check]) -> list[DataFrame]:
    """One DataFrame of (check_name, count_value) rows per table pass."""
    frames: list[DataFrame] = []
    simple: dict[str, list[Check]] = {}
    fact_names = [c.name for c in checks if c.name in FACT_CHECKS]
    if len(fact_names) > 1:
        frames.append(_fact_checks_frame(star, fact_names))
        checks = [c for c in checks if c.name not in FACT_CHECKS]
    for chk in checks:
        if chk.condition is not None or chk.kind == ROW_COUNT:
            simple.setdefault(chk.table, []).append(chk)
        elif chk.identity_key is not None:
            frames.append(
                identity_errors(layer_table(star, chk.table), chk.identity_key).select(
                    F.lit(chk.name).alias("check_name"), F.col("v").alias("count_value")
                )
            )
        else:
            frames.append(
                chk.custom(star).select(F.lit(chk.name).alias("check_name"), F.col("v").cast("bigint").alias("count_value"))
            )
    for table, group in simple.items():
        aggs = [
            (F.count(F.lit(1)) if c.kind == ROW_COUNT else F.count_if(c.condition())).cast("bigint").alias(c.name)
            for c in group
        ]
        one = layer_table(star, table).agg(*aggs)
        frames.append(one.unpivot([], [c.name for c in group], "check_name", "count_value"))
    return frames


def run_checks(star: Star, names: list[str] | None = None) -> DataFrame:
    """(check_name, object, kind, count_value) for the named checks (all by default)."""
    checks = [CHECKS_BY_NAME[n] for n in names] if names else CHECKS
    frames = _check_frames(star, checks)
    counts = reduce(DataFrame.unionByName, frames)
    spark = counts.sparkSession
    meta = spark.createDataFrame(
        [(c.name, c.object, c.kind, i) for i, c in enumerate(checks)],
        "check_name string, object string, kind string, _pos int",
    )
    # The metadata has one row per check: a bounded broadcast.
    return (
        counts.join(F.broadcast(meta), "check_name")
        .orderBy("_pos")
        .select("check_name", "object", "kind", "count_value")
    )


def quality_report(star: Star) -> DataFrame:
    """All 27 checks as one report."""
    return run_checks(star)


def single_check(star: Star, name: str) -> DataFrame:
    """One check in its own shape: (object, error_count) or (object, row_count)."""
    chk = CHECKS_BY_NAME[name]
    return run_checks(star, [name]).select("object", F.col("count_value").alias(chk.kind))


def orphan_flags(fact: DataFrame, dim_products: DataFrame, dim_customers: DataFrame) -> DataFrame:
    """Every fact row with flags for a product or customer key that matches no
    dimension row (a NULL key never matches)."""
    flagged = flag_missing(fact, "product_key", dim_products, "missing_product")
    return flag_missing(flagged, "customer_key", dim_customers, "missing_customer")


def orphan_fact_rows(star: Star) -> DataFrame:
    """Fact rows that miss the product dimension, the customer dimension, or both."""
    flagged = orphan_flags(star.fact_sales, star.dim_products, star.dim_customers)
    return flagged.filter(F.col("missing_product") | F.col("missing_customer"))


def repeated_key_rows(star: Star) -> DataFrame:
    """(object, key_value, occurrences) for every key value held by more than
    one row, in the four tables the identity checks inspect."""
    sources = [
        (B_CUST, star.raw["crm_cust_info"], "cst_id"),
        (S_CUST, star.customers, "cst_id"),
        (S_PRD, star.products, "prd_id"),
        (S_SALES, star.sales, "sls_ord_num"),
    ]
    frames = [
        df.filter(F.col(key).isNotNull())
        .groupBy(key)
        .agg(F.count(F.lit(1)).alias("occurrences"))
        .filter(F.col("occurrences") > 1)
        .select(F.lit(obj).alias("object"), F.col(key).cast("string").alias("key_value"), "occurrences")
        for obj, df, key in sources
    ]
    return reduce(DataFrame.unionByName, frames)


# Reference SQL (DuckDB) over the raw feeds; Silver and Gold come from the
# common table expressions of ``with_star``.
def _identity_sql(obj: str, table: str, key: str) -> str:
    return (
        f"SELECT '{obj}' AS object, count(*)::BIGINT AS error_count FROM {table} WHERE {key} IS NULL"
        f" OR {key} IN (SELECT {key} FROM {table} GROUP BY {key} HAVING count(*) > 1)"
    )


def _count_sql(obj: str, table: str, cond: str, label: str = "error_count") -> str:
    return f"SELECT '{obj}' AS object, count(*)::BIGINT AS {label} FROM {table} WHERE {cond}"


_DAY_FIRST_SQL = "CASE WHEN trim({c}) <> '' THEN strptime({c}, '%d-%m-%Y')::DATE END"

CHECK_BODY_SQL = {
    "dq_bronze_customer_id": _identity_sql(B_CUST, "crm_cust_info", "cst_id"),
    "dq_bronze_first_name": _count_sql(B_CUST, "crm_cust_info", "cst_firstname <> trim(cst_firstname)"),
    "dq_bronze_crm_gender": _count_sql(B_CUST, "crm_cust_info", "upper(trim(cst_gndr)) NOT IN ('M', 'F')"),
    "dq_bronze_product_name": _count_sql(B_PRD, "crm_prd_info", "prd_nm <> trim(prd_nm)"),
    "dq_bronze_product_line": _count_sql(
        B_PRD, "crm_prd_info", "upper(trim(prd_line)) NOT IN ('M', 'R', 'S', 'T')"
    ),
    "dq_bronze_product_cost": _count_sql(
        B_PRD, "crm_prd_info", "prd_cost IS NULL OR CAST(prd_cost AS DECIMAL(38,4)) < 0"
    ),
    "dq_bronze_product_dates": _count_sql(
        B_PRD,
        "crm_prd_info",
        f"{_DAY_FIRST_SQL.format(c='prd_start_dt')} > {_DAY_FIRST_SQL.format(c='prd_end_dt')}",
    ),
    "dq_bronze_order_date": _count_sql(
        B_SALES,
        "crm_sales_info",
        "sls_order_dt IS NULL OR sls_order_dt <= 0 OR length(sls_order_dt::VARCHAR) <> 8"
        " OR sls_order_dt > 20500101 OR sls_order_dt < 19000101",
    ),
    "dq_bronze_sales_math": _count_sql(
        B_SALES,
        "crm_sales_info",
        "sls_sales IS NULL OR sls_quantity IS NULL OR sls_price IS NULL OR sls_sales <= 0"
        " OR sls_quantity <= 0 OR sls_price <= 0"
        " OR sls_sales::BIGINT <> sls_quantity::BIGINT * abs(sls_price::BIGINT)",
    ),
    "dq_bronze_erp_gender": _count_sql(
        "Bronze.erp_cust_az12", "erp_cust_az12", "upper(trim(gen)) NOT IN ('M', 'F', 'MALE', 'FEMALE')"
    ),
    "dq_bronze_country": _count_sql("Bronze.erp_loc_a101", "erp_loc_a101", "cntry IS NULL OR trim(cntry) = ''"),
    "dq_bronze_category": _count_sql(
        "Bronze.erp_px_cat_g1v2",
        "erp_px_cat_g1v2",
        "cat <> trim(cat) OR subcat <> trim(subcat) OR maintenance <> trim(maintenance)",
    ),
    "dq_silver_customer_id": _identity_sql(S_CUST, "silver_customers", "cst_id"),
    "dq_silver_create_date": _count_sql(S_CUST, "silver_customers", "cst_create_date IS NULL"),
    "dq_silver_product_id": _identity_sql(S_PRD, "silver_products", "prd_id"),
    "dq_silver_product_cost": _count_sql(S_PRD, "silver_products", "prd_cost < 0"),
    "dq_silver_product_dates": _count_sql(S_PRD, "silver_products", "prd_start_dt > prd_end_dt"),
    "dq_silver_order_number": _identity_sql(S_SALES, "silver_sales", "sls_ord_num"),
    "dq_silver_sales_positive": _count_sql(
        S_SALES, "silver_sales", "sls_sales <= 0 OR sls_quantity <= 0 OR sls_price <= 0"
    ),
    "dq_silver_birthdate": _count_sql("Silver.erp_cust_az12", "silver_demographics", "bdate IS NULL"),
    "dq_silver_country": _count_sql("Silver.erp_loc_a101", "silver_locations", "cntry = 'N/A'"),
    "dq_silver_category": _count_sql(
        "Silver.erp_px_cat_g1v2",
        "silver_categories",
        "cat <> upper(trim(cat)) OR subcat <> upper(trim(subcat)) OR maintenance <> upper(trim(maintenance))",
    ),
    "dq_gold_customer_rows": _count_sql("Gold.dim_customers", "dim_customers", "TRUE", "row_count"),
    "dq_gold_product_rows": _count_sql("Gold.dim_products", "dim_products", "TRUE", "row_count"),
    "dq_gold_sales_rows": _count_sql("Gold.fact_sales", "fact_sales", "TRUE", "row_count"),
    "dq_gold_orphans": (
        "SELECT 'Gold.fact_sales' AS object, count(*)::BIGINT AS error_count FROM fact_sales f"
        " LEFT JOIN dim_customers c ON f.customer_key = c.customer_key"
        " LEFT JOIN dim_products p ON f.product_key = p.product_key"
        " WHERE c.customer_key IS NULL OR p.product_key IS NULL"
    ),
    "dq_gold_null_keys": (
        "SELECT 'Gold.fact_sales' AS object, (sum(CASE WHEN customer_key IS NULL THEN 1 ELSE 0 END)"
        " + sum(CASE WHEN product_key IS NULL THEN 1 ELSE 0 END))::BIGINT AS error_count FROM fact_sales"
    ),
}

CHECK_SQL = {name: with_star(body) for name, body in CHECK_BODY_SQL.items()}

QUALITY_REPORT_SQL = with_star(
    " UNION ALL ".join(
        f"SELECT '{c.name}' AS check_name, object, '{c.kind}' AS kind, {c.kind}::BIGINT AS count_value"
        f" FROM ({CHECK_BODY_SQL[c.name]})"
        for c in CHECKS
    )
)

REPEATED_KEY_ROWS_SQL = with_star(
    " UNION ALL ".join(
        f"SELECT '{obj}' AS object, {key}::VARCHAR AS key_value, count(*)::BIGINT AS occurrences FROM {table}"
        f" WHERE {key} IS NOT NULL GROUP BY {key} HAVING count(*) > 1"
        for obj, table, key in (
            (B_CUST, "crm_cust_info", "cst_id"),
            (S_CUST, "silver_customers", "cst_id"),
            (S_PRD, "silver_products", "prd_id"),
            (S_SALES, "silver_sales", "sls_ord_num"),
        )
    )
)

ORPHAN_FACT_ROWS_SQL = with_star(
    "SELECT f.*, p.product_key IS NULL AS missing_product, c.customer_key IS NULL AS missing_customer"
    " FROM fact_sales f"
    " LEFT JOIN (SELECT DISTINCT product_key FROM dim_products) p ON f.product_key = p.product_key"
    " LEFT JOIN (SELECT DISTINCT customer_key FROM dim_customers) c ON f.customer_key = c.customer_key"
    " WHERE p.product_key IS NULL OR c.customer_key IS NULL"
)
