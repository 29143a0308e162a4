"""Silver layer: typed, cleaned and conformed copies of the six raw feeds.

Each function takes the raw (Bronze) DataFrame and returns the Silver rows.
Only two of them shuffle: the latest-customer choice and the product
validity ranges. No row enters Python.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.functions import cleanse as C
from strata.functions.dates import DAY_FIRST, YEAR_FIRST, parse_date_text, parse_int_date
from strata.operators.history import derive_end_dates
from strata.operators.keys import DEFAULT_ROWS_PER_BUCKET
from strata.operators.latest import latest_per_key

AsOf = dt.date | str | Column | None

CUSTOMER_TIES = ["cst_key", "cst_firstname", "cst_lastname", "cst_marital_status", "cst_gndr"]
# Raw columns that order versions sharing a start date, after prd_id.
PRODUCT_TIES = ["prd_nm", "prd_cost", "prd_line", "prd_start_dt", "prd_end_dt"]


def latest_customer_order() -> list[Column]:
    """Which raw customer row wins: greatest create-date text (binary order),
    an undated row above every dated one, then the tie columns ascending."""
    return [F.col("cst_create_date").desc_nulls_first()] + [F.col(c).asc_nulls_last() for c in CUSTOMER_TIES]


def clean_customer_columns(df: DataFrame, strict: bool = True, keep: Sequence[str] = ()) -> DataFrame:
    """Trim keys and names, decode codes and parse the create date. Columns in ``keep`` come along."""
    return df.select(
        F.col("cst_id").cast("bigint").alias("cst_id"),
        F.trim("cst_key").alias("cst_key"),
        F.trim("cst_firstname").alias("cst_firstname"),
        F.trim("cst_lastname").alias("cst_lastname"),
        C.decode_marital_status("cst_marital_status").alias("cst_marital_status"),
        C.decode_crm_gender("cst_gndr").alias("cst_gndr"),
        parse_date_text("cst_create_date", YEAR_FIRST, strict).alias("cst_create_date"),
        *keep,
    )


def silver_customers(raw: DataFrame, strict: bool = True) -> DataFrame:
    """Latest row per customer id (NULL ids dropped), cleaned."""
    return clean_customer_columns(latest_per_key(raw, "cst_id", latest_customer_order()), strict)


def silver_products(
    raw: DataFrame,
    strict: bool = True,
    full_key_column: str | None = None,
    rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET,
) -> DataFrame:
    """One row per raw version: category id and short key split from the full
    key, cost defaulted, line decoded, and validity ranges derived from
    consecutive starts of the same full raw key (the raw end is discarded).

    ``full_key_column`` also keeps the full raw key under that name, for
    merges that re-derive ranges per key later."""
    with_start = raw.withColumn("prd_start", parse_date_text("prd_start_dt", DAY_FIRST, strict))
    ranged = derive_end_dates(
        with_start, "prd_key", "prd_start", ["prd_start", "prd_id", *PRODUCT_TIES], end="prd_end",
        rows_per_bucket=rows_per_bucket,
    )
    return ranged.select(
        F.col("prd_id").cast("bigint").alias("prd_id"),
        C.category_id("prd_key").alias("cat_id"),
        C.short_product_key("prd_key").alias("prd_key"),
        F.trim("prd_nm").alias("prd_nm"),
        C.default_cost("prd_cost", strict).alias("prd_cost"),
        C.decode_product_line("prd_line").alias("prd_line"),
        F.col("prd_start").alias("prd_start_dt"),
        F.col("prd_end").alias("prd_end_dt"),
        *([F.col("prd_key").alias(full_key_column)] if full_key_column else []),
    )


def silver_sales(raw: DataFrame, strict: bool = True, keep: Sequence[str] = ()) -> DataFrame:
    """One row per raw line: integer dates parsed, sales and price repaired. Columns in ``keep`` come along.

    Both repairs read the raw values, never each other's result.
    """
    s, q, p = "sls_sales", "sls_quantity", "sls_price"
    return raw.select(
        "sls_ord_num",
        "sls_prd_key",
        F.col("sls_cust_id").cast("bigint").alias("sls_cust_id"),
        parse_int_date("sls_order_dt", strict).alias("sls_order_dt"),
        parse_int_date("sls_ship_dt", strict).alias("sls_ship_dt"),
        parse_int_date("sls_due_dt", strict).alias("sls_due_dt"),
        C.repair_sales(s, q, p).alias("sls_sales"),
        F.col(q).cast("int").alias("sls_quantity"),
        C.repair_price(s, q, p).alias("sls_price"),
        *keep,
    )


def silver_demographics(raw: DataFrame, as_of: AsOf = None, strict: bool = True) -> DataFrame:
    """One row per raw row: NAS prefix stripped once, future birth dates
    cleared (``as_of`` defaults to the run date), gender standardised."""
    return raw.select(
        C.strip_key_prefix("cid").alias("cid"),
        C.null_future_date(parse_date_text("bdate", YEAR_FIRST, strict), as_of).alias("bdate"),
        C.decode_erp_gender("gen").alias("gen"),
    )


def silver_locations(raw: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """One row per raw row: dashes removed from the key, country standardised. Columns in ``keep`` come along."""
    return raw.select(
        C.strip_key_separators("cid").alias("cid"),
        C.standardize_country("cntry").alias("cntry"),
        *keep,
    )


def silver_categories(raw: DataFrame) -> DataFrame:
    """One row per raw row: category, subcategory and maintenance normalised."""
    return raw.select(
        "id",
        C.norm("cat").alias("cat"),
        C.norm("subcat").alias("subcat"),
        C.norm("maintenance").alias("maintenance"),
    )


def migrate_sales_dates(df: DataFrame, strict: bool = True) -> DataFrame:
    """Convert the three sales date columns from YYYYMMDD integers to dates.

    Inspects the schema first: columns that are already dates pass through, so
    the step is idempotent.
    """
    date_cols = ("sls_order_dt", "sls_ship_dt", "sls_due_dt")
    types = {f.name: f.dataType.typeName() for f in df.schema.fields}
    if all(types[c] == "date" for c in date_cols):
        return df
    return df.select(
        *[
            (parse_int_date(c, strict) if c in date_cols and types[c] != "date" else F.col(c)).alias(c)
            for c in df.columns
        ]
    )


def needs_date_migration(df: DataFrame) -> bool:
    """True when any of the three sales date columns is not a date."""
    types = {f.name: f.dataType.typeName() for f in df.schema.fields}
    return any(types.get(c) != "date" for c in ("sls_order_dt", "sls_ship_dt", "sls_due_dt"))


# Reference SQL (DuckDB) over the raw feeds registered as views under their
# own names; used by the tests as an independent statement of each load.
# The reporting date is pinned to 2025-01-01.
SILVER_CUSTOMERS_SQL = """
SELECT cst_id, trim(cst_key) AS cst_key, trim(cst_firstname) AS cst_firstname,
       trim(cst_lastname) AS cst_lastname,
       CASE upper(trim(cst_marital_status)) WHEN 'S' THEN 'Single' WHEN 'M' THEN 'Married' ELSE 'N/A' END
         AS cst_marital_status,
       CASE upper(trim(cst_gndr)) WHEN 'F' THEN 'Female' WHEN 'M' THEN 'Male' ELSE 'N/A' END AS cst_gndr,
       CASE WHEN trim(cst_create_date) <> '' THEN strptime(cst_create_date, '%Y-%m-%d')::DATE END
         AS cst_create_date
FROM (
  SELECT *, row_number() OVER (
      PARTITION BY cst_id
      ORDER BY cst_create_date DESC NULLS FIRST, cst_key ASC NULLS LAST, cst_firstname ASC NULLS LAST,
               cst_lastname ASC NULLS LAST, cst_marital_status ASC NULLS LAST, cst_gndr ASC NULLS LAST) AS rn
  FROM crm_cust_info WHERE cst_id IS NOT NULL
) WHERE rn = 1
"""

SILVER_PRODUCTS_SQL = """
SELECT prd_id,
       replace(substr(prd_key, 1, 5), '-', '_') AS cat_id,
       substr(prd_key, 7) AS prd_key,
       trim(prd_nm) AS prd_nm,
       coalesce(CAST(prd_cost AS DECIMAL(18,4)), 0)::DECIMAL(18,4) AS prd_cost,
       CASE upper(trim(prd_line)) WHEN 'M' THEN 'Mountain' WHEN 'R' THEN 'Road'
            WHEN 'S' THEN 'Other Sales' WHEN 'T' THEN 'Touring' ELSE 'N/A' END AS prd_line,
       prd_start AS prd_start_dt,
       (lead(prd_start) OVER (
           PARTITION BY prd_key
           ORDER BY prd_start ASC NULLS LAST, prd_id ASC NULLS LAST, prd_nm ASC NULLS LAST,
                    prd_cost ASC NULLS LAST, prd_line ASC NULLS LAST, prd_start_dt ASC NULLS LAST,
                    prd_end_dt ASC NULLS LAST) - 1) AS prd_end_dt
FROM (
  SELECT *, CASE WHEN trim(prd_start_dt) <> '' THEN strptime(prd_start_dt, '%d-%m-%Y')::DATE END AS prd_start
  FROM crm_prd_info
)
"""

_INT_DATE_SQL = "CASE WHEN {c}::VARCHAR <> '0' AND length({c}::VARCHAR) = 8 THEN strptime({c}::VARCHAR, '%Y%m%d')::DATE END"

SILVER_SALES_SQL = f"""
SELECT sls_ord_num, sls_prd_key, sls_cust_id,
       {_INT_DATE_SQL.format(c="sls_order_dt")} AS sls_order_dt,
       {_INT_DATE_SQL.format(c="sls_ship_dt")} AS sls_ship_dt,
       {_INT_DATE_SQL.format(c="sls_due_dt")} AS sls_due_dt,
       CAST(CASE WHEN sls_sales IS NULL OR sls_sales <= 0
                   OR sls_sales::BIGINT <> sls_quantity::BIGINT * abs(sls_price::BIGINT)
                 THEN sls_quantity::BIGINT * abs(sls_price::BIGINT) ELSE sls_sales END AS DECIMAL(18,4))
         AS sls_sales,
       sls_quantity,
       CAST(CASE WHEN sls_price IS NULL OR sls_price <= 0
                 THEN sls_sales::BIGINT // nullif(sls_quantity::BIGINT, 0) ELSE sls_price END AS DECIMAL(18,4))
         AS sls_price
FROM crm_sales_info
"""

SILVER_DEMOGRAPHICS_SQL = """
SELECT CASE WHEN cid LIKE 'NAS%' THEN substr(cid, 4) ELSE cid END AS cid,
       CASE WHEN b <= DATE '2025-01-01' THEN b END AS bdate,
       CASE WHEN upper(trim(gen)) IN ('F', 'FEMALE') THEN 'Female'
            WHEN upper(trim(gen)) IN ('M', 'MALE') THEN 'Male' ELSE 'N/A' END AS gen
FROM (SELECT *, CASE WHEN trim(bdate) <> '' THEN strptime(bdate, '%Y-%m-%d')::DATE END AS b FROM erp_cust_az12)
"""

SILVER_LOCATIONS_SQL = """
SELECT replace(cid, '-', '') AS cid,
       CASE WHEN upper(trim(cntry)) = 'DE' THEN 'Germany'
            WHEN upper(trim(cntry)) IN ('US', 'USA') THEN 'United States'
            WHEN cntry IS NULL OR trim(cntry) = '' THEN 'N/A'
            ELSE cntry END AS cntry
FROM erp_loc_a101
"""

SILVER_CATEGORIES_SQL = """
SELECT id, upper(trim(cat)) AS cat, upper(trim(subcat)) AS subcat, upper(trim(maintenance)) AS maintenance
FROM erp_px_cat_g1v2
"""

# All six loads as named common table expressions, for queries built on them.
SILVER_CTES_SQL = f"""
silver_customers AS ({SILVER_CUSTOMERS_SQL}),
silver_products AS ({SILVER_PRODUCTS_SQL}),
silver_sales AS ({SILVER_SALES_SQL}),
silver_demographics AS ({SILVER_DEMOGRAPHICS_SQL}),
silver_locations AS ({SILVER_LOCATIONS_SQL}),
silver_categories AS ({SILVER_CATEGORIES_SQL})
"""

MIGRATE_SALES_DATES_SQL = f"""
SELECT sls_ord_num, sls_prd_key, sls_cust_id,
       {_INT_DATE_SQL.format(c="sls_order_dt")} AS sls_order_dt,
       {_INT_DATE_SQL.format(c="sls_ship_dt")} AS sls_ship_dt,
       {_INT_DATE_SQL.format(c="sls_due_dt")} AS sls_due_dt,
       sls_sales, sls_quantity, sls_price
FROM crm_sales_info
"""
