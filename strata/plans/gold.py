"""Gold layer: the customer and product dimensions and the sales fact.

All joins are left outer equi-joins: NULL keys never match, repeated
right-hand keys multiply rows, and unmatched rows stay with NULLs.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.functions import cleanse as C
from strata.operators.joins import DEFAULT_BROADCAST_ROWS, broadcast_if_small, lookup_join
from strata.operators.keys import DEFAULT_ROWS_PER_BUCKET, number_rows
from strata.plans.silver import SILVER_CTES_SQL

DIM_CUSTOMER_COLUMNS = [
    "customer_id",
    "customer_number",
    "first_name",
    "last_name",
    "marital_status",
    "gender",
    "create_date",
    "birthdate",
    "country",
]
DIM_PRODUCT_COLUMNS = [
    "product_id",
    "product_number",
    "product_name",
    "category_id",
    "category",
    "subcategory",
    "maintenance",
    "cost",
    "product_line",
    "start_date",
]
FACT_COLUMNS = [
    "order_number",
    "product_key",
    "customer_key",
    "order_date",
    "ship_date",
    "due_date",
    "sales_amount",
    "quantity",
    "price",
]


def customer_rows(customers: DataFrame, demographics: DataFrame, locations: DataFrame) -> DataFrame:
    """Silver customers enriched with every matching demographic and location
    row (exact, case-sensitive key match), before numbering.

    Both joins are on the customer number, so the second join reuses the
    first one's partitioning: three tables, three shuffles.
    """
    c = customers.alias("c")
    d = demographics.select(F.col("cid").alias("d_cid"), "bdate", "gen")
    loc = locations.select(F.col("cid").alias("l_cid"), "cntry")
    joined = c.join(d, F.col("c.cst_key") == F.col("d_cid"), "left").join(
        loc, F.col("c.cst_key") == F.col("l_cid"), "left"
    )
    return joined.select(
        F.col("cst_id").alias("customer_id"),
        F.col("cst_key").alias("customer_number"),
        F.col("cst_firstname").alias("first_name"),
        F.col("cst_lastname").alias("last_name"),
        F.col("cst_marital_status").alias("marital_status"),
        C.resolve_gender("cst_gndr", "gen").alias("gender"),
        F.col("cst_create_date").alias("create_date"),
        F.col("bdate").alias("birthdate"),
        F.col("cntry").alias("country"),
    )


def dim_customers(
    customers: DataFrame,
    demographics: DataFrame,
    locations: DataFrame,
    rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET,
) -> DataFrame:
    """The customer dimension with customer_key 1..n by customer_id, ties
    broken by the other columns in order, ascending with NULLs last."""
    rows = customer_rows(customers, demographics, locations)
    return number_rows(rows, DIM_CUSTOMER_COLUMNS, "customer_key", rows_per_bucket=rows_per_bucket)


def product_rows(products: DataFrame, categories: DataFrame) -> DataFrame:
    """Current product versions (open-ended) with their category attributes.

    The lookup is broadcast only after its size is checked.
    """
    current = products.filter(F.col("prd_end_dt").isNull())
    cat = broadcast_if_small(
        categories.select(F.trim("id").alias("_cat_key"), "cat", "subcat", "maintenance")
    )
    joined = current.join(cat, F.trim(F.col("cat_id")) == F.col("_cat_key"), "left")
    return joined.select(
        F.col("prd_id").alias("product_id"),
        F.col("prd_key").alias("product_number"),
        F.col("prd_nm").alias("product_name"),
        F.col("cat_id").alias("category_id"),
        C.default_unknown("cat").alias("category"),
        C.default_unknown("subcat").alias("subcategory"),
        C.default_unknown("maintenance").alias("maintenance"),
        F.col("prd_cost").alias("cost"),
        F.col("prd_line").alias("product_line"),
        F.col("prd_start_dt").alias("start_date"),
    )


PRODUCT_KEY_ORDER = [
    "start_date",
    "product_number",
    "product_id",
    "product_name",
    "category_id",
    "category",
    "subcategory",
    "maintenance",
    "cost",
    "product_line",
]


def dim_products(
    products: DataFrame, categories: DataFrame, rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET
) -> DataFrame:
    """The product dimension with product_key 1..n by start date, then short
    key, then the other columns, ascending with NULLs last."""
    rows = product_rows(products, categories)
    numbered = number_rows(rows, PRODUCT_KEY_ORDER, "product_key", rows_per_bucket=rows_per_bucket)
    return numbered.select("product_key", *DIM_PRODUCT_COLUMNS)


def fact_sales(
    sales: DataFrame, products: DataFrame, customers: DataFrame, attributes: Sequence[str] = ()
) -> DataFrame:
    """Silver sales with the surrogate keys of the current product version and
    the customer. Several matches multiply a line; no match leaves NULL.

    ``attributes`` are further columns of either dimension to bring along, so
    that a report by category or country joins each dimension only once.

    The dimensions grow with the data, so none is broadcast whole, and a customer or
    product with a tenth of all lines is spread over several tasks. Lines of the
    best-selling products are not moved to find their product.
    """
    of_product, of_customer = ([a for a in attributes if a in dim.columns] for dim in (products, customers))
    p = products.select(F.col("product_number").alias("_pn"), "product_key", *of_product)
    c = customers.select(F.col("customer_id").alias("_cid"), "customer_key", *of_customer)
    with_products = lookup_join(
        sales, p, "sls_prd_key", "_pn", spread_by="sls_ord_num", keys_in_place=DEFAULT_BROADCAST_ROWS
    )
    joined = lookup_join(with_products, c, "sls_cust_id", "_cid", spread_by="sls_ord_num", counted=sales)
    return joined.select(
        F.col("sls_ord_num").alias("order_number"),
        "product_key",
        "customer_key",
        F.col("sls_order_dt").alias("order_date"),
        F.col("sls_ship_dt").alias("ship_date"),
        F.col("sls_due_dt").alias("due_date"),
        F.col("sls_sales").alias("sales_amount"),
        F.col("sls_quantity").alias("quantity"),
        F.col("sls_price").alias("price"),
        *attributes,
    )


# Reference SQL (DuckDB) over the raw feeds, built on the Silver statements.
DIM_CUSTOMERS_BODY_SQL = """
SELECT row_number() OVER (ORDER BY customer_id ASC NULLS LAST, customer_number ASC NULLS LAST,
         first_name ASC NULLS LAST, last_name ASC NULLS LAST, marital_status ASC NULLS LAST,
         gender ASC NULLS LAST, create_date ASC NULLS LAST, birthdate ASC NULLS LAST,
         country ASC NULLS LAST)::BIGINT AS customer_key, *
FROM (
  SELECT c.cst_id AS customer_id, c.cst_key AS customer_number, c.cst_firstname AS first_name,
         c.cst_lastname AS last_name, c.cst_marital_status AS marital_status,
         CASE WHEN c.cst_gndr <> 'N/A' THEN c.cst_gndr ELSE coalesce(d.gen, 'N/A') END AS gender,
         c.cst_create_date AS create_date, d.bdate AS birthdate, l.cntry AS country
  FROM silver_customers c
  LEFT JOIN silver_demographics d ON c.cst_key = d.cid
  LEFT JOIN silver_locations l ON c.cst_key = l.cid
)
"""

DIM_PRODUCTS_BODY_SQL = """
SELECT row_number() OVER (ORDER BY start_date ASC NULLS LAST, product_number ASC NULLS LAST,
         product_id ASC NULLS LAST, product_name ASC NULLS LAST, category_id ASC NULLS LAST,
         category ASC NULLS LAST, subcategory ASC NULLS LAST, maintenance ASC NULLS LAST,
         cost ASC NULLS LAST, product_line ASC NULLS LAST)::BIGINT AS product_key, *
FROM (
  SELECT p.prd_id AS product_id, p.prd_key AS product_number, p.prd_nm AS product_name,
         p.cat_id AS category_id, coalesce(c.cat, 'UNKNOWN') AS category,
         coalesce(c.subcat, 'UNKNOWN') AS subcategory, coalesce(c.maintenance, 'UNKNOWN') AS maintenance,
         p.prd_cost AS cost, p.prd_line AS product_line, p.prd_start_dt AS start_date
  FROM silver_products p
  LEFT JOIN silver_categories c ON trim(p.cat_id) = trim(c.id)
  WHERE p.prd_end_dt IS NULL
)
"""

FACT_SALES_BODY_SQL = """
SELECT s.sls_ord_num AS order_number, p.product_key, c.customer_key,
       s.sls_order_dt AS order_date, s.sls_ship_dt AS ship_date, s.sls_due_dt AS due_date,
       s.sls_sales AS sales_amount, s.sls_quantity AS quantity, s.sls_price AS price
FROM silver_sales s
LEFT JOIN dim_products p ON s.sls_prd_key = p.product_number
LEFT JOIN dim_customers c ON s.sls_cust_id = c.customer_id
"""


def with_star(select_sql: str) -> str:
    """Prefix a statement with the Silver and Gold common table expressions."""
    return (
        f"WITH {SILVER_CTES_SQL}, dim_customers AS ({DIM_CUSTOMERS_BODY_SQL}),"
        f" dim_products AS ({DIM_PRODUCTS_BODY_SQL}), fact_sales AS ({FACT_SALES_BODY_SQL})\n"
        f"SELECT * FROM (\n{select_sql}\n)"
    )


DIM_CUSTOMERS_SQL = with_star("SELECT * FROM dim_customers")
DIM_PRODUCTS_SQL = with_star("SELECT * FROM dim_products")
FACT_SALES_SQL = with_star("SELECT * FROM fact_sales")
