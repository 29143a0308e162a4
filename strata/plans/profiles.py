"""Profiles of single warehouse rules over whole tables.

Each profile applies one cleansing rule, join, window or aggregate from the
warehouse to a full table and reports what it did, so a data team can review
a rule on real data: code maps come back as (raw value, result, rows), row
rules as the affected rows with before and after values.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.functions import cleanse as C
from strata.functions.dates import parse_int_date
from strata.operators.latest import latest_per_key
from strata.plans import gold
from strata.plans.silver import latest_customer_order
from strata.plans.verify import verify_missing_keys
from strata.plans.star import Star


def value_map(df: DataFrame, inputs: list[str], output: Column) -> DataFrame:
    """(inputs..., result, rows) for every distinct input combination."""
    return df.groupBy(*inputs).agg(F.count(F.lit(1)).cast("bigint").alias("rows")).select(
        *inputs, output.alias("result"), "rows"
    )


def decode_marital_status(star: Star) -> DataFrame:
    return value_map(star.raw["crm_cust_info"], ["cst_marital_status"], C.decode_marital_status("cst_marital_status"))


def decode_crm_gender(star: Star) -> DataFrame:
    return value_map(star.raw["crm_cust_info"], ["cst_gndr"], C.decode_crm_gender("cst_gndr"))


def decode_erp_gender(star: Star) -> DataFrame:
    return value_map(star.raw["erp_cust_az12"], ["gen"], C.decode_erp_gender("gen"))


def decode_product_line(star: Star) -> DataFrame:
    return value_map(star.raw["crm_prd_info"], ["prd_line"], C.decode_product_line("prd_line"))


def standardize_country(star: Star) -> DataFrame:
    return value_map(star.raw["erp_loc_a101"], ["cntry"], C.standardize_country("cntry"))


def split_product_key(star: Star) -> DataFrame:
    raw = star.raw["crm_prd_info"]
    return raw.groupBy("prd_key").agg(F.count(F.lit(1)).cast("bigint").alias("rows")).select(
        "prd_key", C.category_id("prd_key").alias("cat_id"), C.short_product_key("prd_key").alias("short_key"), "rows"
    )


def default_cost(star: Star) -> DataFrame:
    return value_map(star.raw["crm_prd_info"], ["prd_cost"], C.default_cost("prd_cost"))


def parse_int_dates(star: Star) -> DataFrame:
    """Every distinct YYYYMMDD value of the three sales date columns, parsed."""
    raw = star.raw["crm_sales_info"]
    values = raw.select(F.explode(F.array("sls_order_dt", "sls_ship_dt", "sls_due_dt")).alias("value"))
    return value_map(values, ["value"], parse_int_date("value"))


def _repairs(star: Star) -> DataFrame:
    raw = star.raw["crm_sales_info"]
    s, q, p = "sls_sales", "sls_quantity", "sls_price"
    return raw.groupBy(s, q, p).agg(F.count(F.lit(1)).cast("bigint").alias("rows")).select(
        s, q, p, C.repair_sales(s, q, p).alias("repaired_sales"), C.repair_price(s, q, p).alias("repaired_price"), "rows"
    )


def repair_sales(star: Star) -> DataFrame:
    """Distinct (sales, quantity, price) combinations the sales repair changes."""
    r = _repairs(star)
    return r.filter(~F.col("repaired_sales").eqNullSafe(F.col("sls_sales").cast("decimal(18,4)"))).drop(
        "repaired_price"
    )


def repair_price(star: Star) -> DataFrame:
    """Distinct (sales, quantity, price) combinations the price repair changes."""
    r = _repairs(star)
    return r.filter(~F.col("repaired_price").eqNullSafe(F.col("sls_price").cast("decimal(18,4)"))).drop(
        "repaired_sales"
    )


def strip_key_prefix(star: Star) -> DataFrame:
    raw = star.raw["erp_cust_az12"]
    return raw.filter(F.col("cid").startswith(C.KEY_PREFIX)).select("cid", C.strip_key_prefix("cid").alias("result"))


def strip_key_separators(star: Star) -> DataFrame:
    raw = star.raw["erp_loc_a101"]
    return raw.filter(F.col("cid").contains("-")).select("cid", C.strip_key_separators("cid").alias("result"))


def null_future_date(star: Star) -> DataFrame:
    """Demographic rows whose birth date the as-of rule clears."""
    raw = star.raw["erp_cust_az12"].withColumn("_b", F.to_date("bdate", "yyyy-M-d"))
    cleared = raw.filter(F.col("_b").isNotNull() & C.null_future_date("_b", star.as_of).isNull())
    return cleared.select("cid", "bdate")


def normalize_category(star: Star) -> DataFrame:
    raw = star.raw["erp_px_cat_g1v2"]
    return raw.select(
        "id", "cat", C.norm("cat").alias("cat_result"), "subcat", C.norm("subcat").alias("subcat_result"),
        "maintenance", C.norm("maintenance").alias("maintenance_result"),
    )


def resolve_gender(star: Star) -> DataFrame:
    """(CRM gender, ERP gender, resolved gender, rows) over the joined customers."""
    c = star.customers.select(F.col("cst_key").alias("k"), "cst_gndr")
    d = star.demographics.select(F.col("cid").alias("k"), "gen")
    joined = c.join(d, "k", "left")
    return value_map(joined, ["cst_gndr", "gen"], C.resolve_gender("cst_gndr", "gen"))


def default_unknown(star: Star) -> DataFrame:
    """Current products whose category attributes fall back to UNKNOWN."""
    return star.dim_products.filter(
        (F.col("category") == C.UNKNOWN) | (F.col("subcategory") == C.UNKNOWN) | (F.col("maintenance") == C.UNKNOWN)
    ).select("product_key", "product_number", "category_id", "category", "subcategory", "maintenance")


def join_demographics(star: Star) -> DataFrame:
    """Silver customers with every matching demographic row (exact key)."""
    d = star.demographics.select(F.col("cid").alias("_cid"), "bdate", "gen")
    return star.customers.join(d, F.col("cst_key") == F.col("_cid"), "left").drop("_cid")


def join_location(star: Star) -> DataFrame:
    """The demographics join, then every matching location row."""
    loc = star.locations.select(F.col("cid").alias("_lid"), "cntry")
    return join_demographics(star).join(loc, F.col("cst_key") == F.col("_lid"), "left").drop("_lid")


def join_category(star: Star) -> DataFrame:
    """Current products with their category row (trimmed ids)."""
    return gold.product_rows(star.products, star.categories)


def lookup_product_key(star: Star) -> DataFrame:
    """Silver sales lines with the product key of the current version."""
    p = star.dim_products.select(F.col("product_number").alias("_pn"), "product_key")
    return star.sales.join(p, F.col("sls_prd_key") == F.col("_pn"), "left").drop("_pn")


def lookup_customer_key(star: Star) -> DataFrame:
    """Silver sales lines with the customer's surrogate key."""
    c = star.dim_customers.select(F.col("customer_id").alias("_cid"), "customer_key")
    return star.sales.join(c, F.col("sls_cust_id") == F.col("_cid"), "left").drop("_cid")


def semi_join_duplicates(star: Star) -> DataFrame:
    """Raw customer rows whose id occurs more than once."""
    raw = star.raw["crm_cust_info"]
    repeated = raw.groupBy("cst_id").agg(F.count(F.lit(1)).alias("_n")).filter("_n > 1").select("cst_id")
    return raw.join(repeated, "cst_id", "left_semi")


def dedup_latest(star: Star) -> DataFrame:
    """Every raw customer row with a flag for the one the Silver load keeps.

    Equal rows are counted first, and each id's latest row is joined back, so the
    rows of an id that has very many are spread over tasks. Of equal rows one is kept.
    """
    raw = star.raw["crm_cust_info"].filter(F.col("cst_id").isNotNull())
    row = F.struct(*raw.columns)
    latest = latest_per_key(raw, "cst_id", latest_customer_order()).select(F.col("cst_id").alias("_id"), row.alias("_latest"))
    copies = raw.groupBy(*raw.columns).agg(F.count(F.lit(1)).cast("int").alias("_n")).join(latest, F.col("cst_id") == F.col("_id"))
    each = copies.select(*raw.columns, row.eqNullSafe(F.col("_latest")).alias("_is"), F.explode(F.sequence(F.lit(1), "_n")).alias("_copy"))
    return each.select(*raw.columns, (F.col("_is") & (F.col("_copy") == 1)).alias("kept"))


def derive_end_dates(star: Star) -> DataFrame:
    """Each product version with its category id, short key, parsed start and
    derived end."""
    return star.products.select("prd_id", "cat_id", "prd_key", "prd_start_dt", "prd_end_dt")


def customer_surrogate_key(star: Star) -> DataFrame:
    return star.dim_customers.select("customer_key", "customer_id", "customer_number")


def product_surrogate_key(star: Star) -> DataFrame:
    return star.dim_products.select("product_key", "product_id", "product_number", "start_date")


def profile_columns(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per column of each table: rows, NULLs, empty strings, distinct values and characters in all.

    Each table is read once; values are counted per column and task before any shuffle.
    """
    frames = []
    for name, df in tables.items():
        measures = []
        for column, kind in df.dtypes:
            c = F.col(column)
            measures.append(
                F.struct(
                    F.lit(name).alias("table_name"),
                    F.lit(column).alias("column_name"),
                    F.count(F.lit(1)).alias("row_count"),
                    F.count_if(c.isNull()).alias("null_count"),
                    (F.count_if(c == F.lit("")) if kind == "string" else F.lit(0).cast("long")).alias("empty_count"),
                    F.count_distinct(c).alias("distinct_count"),
                    F.coalesce(F.sum(F.length(c.cast("string"))), F.lit(0)).cast("long").alias("characters"),
                )
            )
        frames.append(df.agg(F.array(*measures).alias("columns")).select(F.inline("columns")))
    return reduce(DataFrame.unionByName, frames)


def count_rows(star: Star) -> DataFrame:
    """Rows of each raw feed; 0 for an empty feed."""
    frames = [
        df.agg(F.count(F.lit(1)).cast("bigint").alias("rows")).select(F.lit(name).alias("table_name"), "rows")
        for name, df in star.raw.items()
    ]
    return reduce(DataFrame.unionByName, frames)


def count_non_null(star: Star) -> DataFrame:
    """Non-NULL values per column of each raw feed, one pass per feed."""
    frames = []
    for name, df in star.raw.items():
        counts = df.agg(*[F.count(c).cast("bigint").alias(c) for c in df.columns])
        frames.append(
            counts.unpivot([], df.columns, "column_name", "non_null").select(
                F.lit(name).alias("table_name"), "column_name", "non_null"
            )
        )
    return reduce(DataFrame.unionByName, frames)


def conditional_sum(star: Star) -> DataFrame:
    """Fact rows lacking each key, as SQL sums of 1/0 flags (NULL when empty)."""
    return verify_missing_keys(star.fact_sales)


def group_having(star: Star) -> DataFrame:
    """Raw customer ids held by more than one row, with their row counts."""
    raw = star.raw["crm_cust_info"]
    return raw.groupBy("cst_id").agg(F.count(F.lit(1)).cast("bigint").alias("rows")).filter("rows > 1")


# Reference SQL (DuckDB) over the raw feeds, with the reporting date pinned
# to 2025-01-01.
def _map_sql(table: str, col: str, expr: str) -> str:
    return f"SELECT {col}, {expr} AS result, count(*)::BIGINT AS rows FROM {table} GROUP BY {col}"


_DECODE = "CASE upper(trim({c})) {whens} ELSE 'N/A' END"


def _decode_sql(c: str, codes: dict[str, str]) -> str:
    return _DECODE.format(c=c, whens=" ".join(f"WHEN '{k}' THEN '{v}'" for k, v in codes.items()))


_REPAIR_SALES = (
    "CAST(CASE WHEN sls_sales IS NULL OR sls_sales <= 0"
    " OR sls_sales::BIGINT <> sls_quantity::BIGINT * abs(sls_price::BIGINT)"
    " THEN sls_quantity::BIGINT * abs(sls_price::BIGINT) ELSE sls_sales END AS DECIMAL(18,4))"
)
_REPAIR_PRICE = (
    "CAST(CASE WHEN sls_price IS NULL OR sls_price <= 0"
    " THEN sls_sales::BIGINT // nullif(sls_quantity::BIGINT, 0) ELSE sls_price END AS DECIMAL(18,4))"
)
_SALES_COMBOS = "SELECT sls_sales, sls_quantity, sls_price, count(*)::BIGINT AS rows FROM crm_sales_info GROUP BY 1, 2, 3"

PROFILE_SQL = {
    "decode_marital_status": _map_sql("crm_cust_info", "cst_marital_status",
                                      _decode_sql("cst_marital_status", C.MARITAL_STATUS)),
    "decode_crm_gender": _map_sql("crm_cust_info", "cst_gndr", _decode_sql("cst_gndr", C.CRM_GENDER)),
    "decode_erp_gender": _map_sql("erp_cust_az12", "gen", _decode_sql("gen", C.ERP_GENDER)),
    "decode_product_line": _map_sql("crm_prd_info", "prd_line", _decode_sql("prd_line", C.PRODUCT_LINE)),
    "split_product_key": (
        "SELECT prd_key, replace(substr(prd_key, 1, 5), '-', '_') AS cat_id, substr(prd_key, 7) AS short_key,"
        " count(*)::BIGINT AS rows FROM crm_prd_info GROUP BY prd_key"
    ),
    "default_cost": _map_sql("crm_prd_info", "prd_cost", "coalesce(CAST(prd_cost AS DECIMAL(18,4)), 0)::DECIMAL(18,4)"),
    "parse_int_date": (
        "SELECT value, CASE WHEN value::VARCHAR <> '0' AND length(value::VARCHAR) = 8"
        " THEN strptime(value::VARCHAR, '%Y%m%d')::DATE END AS result, count(*)::BIGINT AS rows"
        " FROM (SELECT unnest([sls_order_dt, sls_ship_dt, sls_due_dt]) AS value FROM crm_sales_info) GROUP BY value"
    ),
    "repair_sales": (
        f"SELECT sls_sales, sls_quantity, sls_price, {_REPAIR_SALES} AS repaired_sales, rows FROM ({_SALES_COMBOS})"
        f" WHERE {_REPAIR_SALES} IS DISTINCT FROM sls_sales::DECIMAL(18,4)"
    ),
    "repair_price": (
        f"SELECT sls_sales, sls_quantity, sls_price, {_REPAIR_PRICE} AS repaired_price, rows FROM ({_SALES_COMBOS})"
        f" WHERE {_REPAIR_PRICE} IS DISTINCT FROM sls_price::DECIMAL(18,4)"
    ),
    "strip_key_prefix": "SELECT cid, substr(cid, 4) AS result FROM erp_cust_az12 WHERE cid LIKE 'NAS%'",
    "strip_key_separators": "SELECT cid, replace(cid, '-', '') AS result FROM erp_loc_a101 WHERE cid LIKE '%-%'",
    "null_future_date": (
        "SELECT cid, bdate FROM erp_cust_az12 WHERE trim(bdate) <> ''"
        " AND strptime(bdate, '%Y-%m-%d')::DATE > DATE '2025-01-01'"
    ),
    "normalize_category": (
        "SELECT id, cat, upper(trim(cat)), subcat, upper(trim(subcat)), maintenance, upper(trim(maintenance))"
        " FROM erp_px_cat_g1v2"
    ),
    "resolve_gender": gold.with_star(
        "SELECT c.cst_gndr, d.gen, CASE WHEN c.cst_gndr <> 'N/A' THEN c.cst_gndr ELSE coalesce(d.gen, 'N/A') END,"
        " count(*)::BIGINT FROM silver_customers c LEFT JOIN silver_demographics d ON c.cst_key = d.cid GROUP BY 1, 2"
    ),
    "default_unknown": gold.with_star(
        "SELECT product_key, product_number, category_id, category, subcategory, maintenance FROM dim_products"
        " WHERE category = 'UNKNOWN' OR subcategory = 'UNKNOWN' OR maintenance = 'UNKNOWN'"
    ),
    "join_demographics": gold.with_star(
        "SELECT c.*, d.bdate, d.gen FROM silver_customers c LEFT JOIN silver_demographics d ON c.cst_key = d.cid"
    ),
    "join_location": gold.with_star(
        "SELECT c.*, d.bdate, d.gen, l.cntry FROM silver_customers c"
        " LEFT JOIN silver_demographics d ON c.cst_key = d.cid LEFT JOIN silver_locations l ON c.cst_key = l.cid"
    ),
    "join_category": gold.with_star(
        "SELECT product_id, product_number, product_name, category_id, category, subcategory, maintenance, cost,"
        " product_line, start_date FROM dim_products"
    ),
    "lookup_product_key": gold.with_star(
        "SELECT s.*, p.product_key FROM silver_sales s LEFT JOIN dim_products p ON s.sls_prd_key = p.product_number"
    ),
    "lookup_customer_key": gold.with_star(
        "SELECT s.*, c.customer_key FROM silver_sales s LEFT JOIN dim_customers c ON s.sls_cust_id = c.customer_id"
    ),
    "semi_join_duplicates": (
        "SELECT * FROM crm_cust_info WHERE cst_id IN"
        " (SELECT cst_id FROM crm_cust_info GROUP BY cst_id HAVING count(*) > 1)"
    ),
    "dedup_latest": (
        "SELECT *, row_number() OVER (PARTITION BY cst_id ORDER BY cst_create_date DESC NULLS FIRST,"
        " cst_key ASC NULLS LAST, cst_firstname ASC NULLS LAST, cst_lastname ASC NULLS LAST,"
        " cst_marital_status ASC NULLS LAST, cst_gndr ASC NULLS LAST) = 1 AS kept"
        " FROM crm_cust_info WHERE cst_id IS NOT NULL"
    ),
    "derive_end_dates": gold.with_star(
        "SELECT prd_id, cat_id, prd_key, prd_start_dt, prd_end_dt FROM silver_products"
    ),
    "customer_surrogate_key": gold.with_star("SELECT customer_key, customer_id, customer_number FROM dim_customers"),
    "product_surrogate_key": gold.with_star(
        "SELECT product_key, product_id, product_number, start_date FROM dim_products"
    ),
    "count_rows": " UNION ALL ".join(
        f"SELECT '{t}' AS table_name, count(*)::BIGINT AS rows FROM {t}"
        for t in ("crm_cust_info", "crm_prd_info", "crm_sales_info", "erp_cust_az12", "erp_loc_a101",
                  "erp_px_cat_g1v2")
    ),
    "group_having": "SELECT cst_id, count(*)::BIGINT AS rows FROM crm_cust_info GROUP BY cst_id HAVING count(*) > 1",
}
PROFILE_SQL["standardize_country"] = _map_sql(
    "erp_loc_a101",
    "cntry",
    "CASE WHEN upper(trim(cntry)) = 'DE' THEN 'Germany' WHEN upper(trim(cntry)) IN ('US', 'USA') THEN 'United States'"
    " WHEN cntry IS NULL OR trim(cntry) = '' THEN 'N/A' ELSE cntry END",
)
