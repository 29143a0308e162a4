"""Loading and refreshing the warehouse: Bronze load, Silver loads, Gold
publication, the full refresh and the feed profile."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions.dates import DAY_FIRST, INT_DATE, YEAR_FIRST, is_valid_date_text
from strata.operators.keys import DEFAULT_ROWS_PER_BUCKET
from strata.plans.gold import fact_sales, with_star
from strata.plans.star import Star
from strata.sources.feeds import FEEDS, MAX_STRING_CHARS, enforce_bounds, read_feed
from strata.sources.warehouse import Warehouse


def bronze_load(spark: SparkSession, feeds_dir: str, store: Warehouse, fmt: str = "parquet") -> DataFrame:
    """Load the six feeds into Bronze with their declared schemas.

    Each feed is read with its explicit schema and written through a bounds
    check; any over-long value or type mismatch fails that write, and the
    table keeps its previous contents. Returns (layer, table_name, row_count).
    """
    counts = load_bronze(store, {name: read_feed(spark, feeds_dir, name, fmt) for name in FEEDS})
    return spark.createDataFrame(
        [("bronze", name, rows) for name, rows in counts.items()], "layer string, table_name string, row_count long"
    )


def load_bronze(store: Warehouse, raw: dict[str, DataFrame]) -> dict[str, int]:
    """Replace the six Bronze tables with the rows in ``raw``, all or none."""
    store.create_layers()
    for spec in FEEDS.values():
        store.create_table("bronze", spec.name, spec.schema)
    return store.overwrite_all("bronze", {name: enforce_bounds(raw[name], spec) for name, spec in FEEDS.items()})


def bronze_tables(store: Warehouse) -> dict[str, DataFrame]:
    return {name: store.read("bronze", name) for name in FEEDS}


def load_silver(store: Warehouse, as_of: dt.date | str | None = None, strict: bool = True) -> dict[str, int]:
    """Rebuild the six Silver tables from Bronze (full overwrite each)."""
    star = Star(bronze_tables(store), as_of=as_of, strict=strict)
    return store.overwrite_all("silver", star.silver_tables())


def silver_star(store: Warehouse, rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET) -> Star:
    """A star whose Silver tables are the stored ones."""
    silver_tables = {name: store.read("silver", name) for name in FEEDS}
    return Star({}, silver_overrides=silver_tables, rows_per_bucket=rows_per_bucket)


def publish_gold(store: Warehouse, rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET) -> dict[str, int]:
    """Publish both dimensions, then the fact from the stored dimensions, so
    the fact's surrogate keys always agree with the published ones."""
    return publish_star(store, silver_star(store, rows_per_bucket))


def publish_star(store: Warehouse, star: Star) -> dict[str, int]:
    """Publish the dimensions and the fact of a star together."""
    dims = {"dim_customers": star.dim_customers, "dim_products": star.dim_products}
    written = store.write_all("gold", dims)
    # The fact reads the new dimension versions before any of them is visible.
    spark = store.spark
    new_products = spark.read.parquet(written["dim_products"][0])
    new_customers = spark.read.parquet(written["dim_customers"][0])
    frames = {**dims, "fact_sales": fact_sales(star.sales, new_products, new_customers)}
    written.update(store.write_all("gold", {"fact_sales": frames["fact_sales"]}))
    store.commit_all("gold", frames, written)
    return {name: rows for name, (_, rows) in written.items()}


def warehouse_refresh(
    spark: SparkSession,
    feeds_dir: str,
    store: Warehouse,
    as_of: dt.date | str | None = None,
    fmt: str = "parquet",
    rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET,
) -> DataFrame:
    """Run Bronze, Silver and Gold in order; any failure raises and stops the
    run. Returns one audit row per table written (15 rows), with the row
    count each table holds after the run. Every step overwrites, so a rerun,
    or a restart after a failure, ends in the same state as one clean run."""
    store.audit.clear()
    bronze_load(spark, feeds_dir, store, fmt)
    load_silver(store, as_of)
    publish_gold(store, rows_per_bucket)
    return store.audit_frame()


# Date-text columns and the format each must follow.
DATE_TEXT_FORMATS = {
    ("crm_cust_info", "cst_create_date"): YEAR_FIRST,
    ("erp_cust_az12", "bdate"): YEAR_FIRST,
    ("crm_prd_info", "prd_start_dt"): DAY_FIRST,
    ("crm_prd_info", "prd_end_dt"): DAY_FIRST,
}
INT_DATE_COLUMNS = ("sls_order_dt", "sls_ship_dt", "sls_due_dt")


def feed_rules(name: str) -> list[tuple[str, str, Column]]:
    """(column, rule, condition) for each kind of value that a feed's Silver load cannot accept."""
    spec = FEEDS[name]
    rules = []
    for f in spec.schema.fields:
        c = F.col(f.name)
        if f.name in spec.bounded_columns:
            rules.append((f.name, "too_long", F.length(c) > MAX_STRING_CHARS))
        if (name, f.name) in DATE_TEXT_FORMATS:
            fmt = DATE_TEXT_FORMATS[(name, f.name)]
            rules.append(
                (f.name, "bad_date", (F.trim(c) != F.lit("")) & ~is_valid_date_text(c, fmt))
            )
        if f.name == "prd_cost":
            rules.append((f.name, "bad_number", c.isNotNull() & c.try_cast("decimal(38,4)").isNull()))
        if f.name in INT_DATE_COLUMNS:
            text = c.cast("string")
            rules.append(
                (f.name, "bad_int_date", (F.length(text) == 8) & F.try_to_date(text, INT_DATE).isNull())
            )
    return rules


def validate_feeds(raw: dict[str, DataFrame]) -> DataFrame:
    """Count the values each Silver load cannot accept, per feed, column and
    rule, zero counts included: one aggregation pass per feed."""
    frames = []
    for name in FEEDS:
        rules = feed_rules(name)
        aliases = [f"r{i}" for i in range(len(rules))]
        counts = raw[name].agg(
            *[F.count_if(cond).cast("bigint").alias(a) for (_, _, cond), a in zip(rules, aliases)]
        )
        long_form = counts.unpivot([], aliases, "_rule_id", "bad_rows")
        labels = F.create_map(
            *[x for (col, rule, _), a in zip(rules, aliases) for x in (F.lit(a), F.array(F.lit(col), F.lit(rule)))]
        )
        frames.append(
            long_form.select(
                F.lit(name).alias("table_name"),
                labels[F.col("_rule_id")][0].alias("column_name"),
                labels[F.col("_rule_id")][1].alias("rule"),
                "bad_rows",
            )
        )
    return reduce(DataFrame.unionByName, frames)


# Reference SQL (DuckDB) over the raw feeds registered as views by name.
def _validate_feeds_sql() -> str:
    parts = []
    for name, spec in FEEDS.items():
        for f in spec.schema.fields:
            c = f.name
            if c in spec.bounded_columns:
                parts.append((name, c, "too_long", f"length({c}) > {MAX_STRING_CHARS}"))
            if (name, c) in DATE_TEXT_FORMATS:
                fmt = "%Y-%m-%d" if DATE_TEXT_FORMATS[(name, c)] == YEAR_FIRST else "%d-%m-%Y"
                parts.append((name, c, "bad_date", f"trim({c}) <> '' AND try_strptime({c}, '{fmt}') IS NULL"))
            if c == "prd_cost":
                parts.append((name, c, "bad_number", f"{c} IS NOT NULL AND TRY_CAST({c} AS DECIMAL(38,4)) IS NULL"))
            if c in INT_DATE_COLUMNS:
                parts.append(
                    (name, c, "bad_int_date",
                     f"length({c}::VARCHAR) = 8 AND try_strptime({c}::VARCHAR, '%Y%m%d') IS NULL")
                )
    return " UNION ALL ".join(
        f"SELECT '{t}' AS table_name, '{c}' AS column_name, '{r}' AS rule,"
        f" count(*) FILTER (WHERE {cond})::BIGINT AS bad_rows FROM {t}"
        for t, c, r, cond in parts
    )


VALIDATE_FEEDS_SQL = _validate_feeds_sql()

BRONZE_LOAD_SQL = " UNION ALL ".join(
    f"SELECT 'bronze' AS layer, '{name}' AS table_name, count(*)::BIGINT AS row_count FROM {name}" for name in FEEDS
)


def _warehouse_refresh_sql() -> str:
    silver_ctes = {
        "crm_cust_info": "silver_customers",
        "crm_prd_info": "silver_products",
        "crm_sales_info": "silver_sales",
        "erp_cust_az12": "silver_demographics",
        "erp_loc_a101": "silver_locations",
        "erp_px_cat_g1v2": "silver_categories",
    }
    rows = [f"SELECT 'bronze' AS layer, '{n}' AS table_name, 'ok' AS status, count(*)::BIGINT AS row_count FROM {n}"
            for n in FEEDS]
    rows += [f"SELECT 'silver', '{n}', 'ok', count(*)::BIGINT FROM {cte}" for n, cte in silver_ctes.items()]
    rows += [f"SELECT 'gold', '{n}', 'ok', count(*)::BIGINT FROM {n}" for n in ("dim_customers", "dim_products",
                                                                               "fact_sales")]
    return with_star(" UNION ALL ".join(rows))


WAREHOUSE_REFRESH_SQL = _warehouse_refresh_sql()
