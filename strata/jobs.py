"""Every warehouse job as a function of ``(spark, feeds_dir)``.

``feeds_dir`` is a folder holding the six raw feeds as Parquet files named
after their tables (``crm_cust_info.parquet`` and so on). Each job reads the
feeds, builds what it needs lazily, and returns a DataFrame; jobs that write
(loads, refreshes, streams) use the session's warehouse folder or its
checkpoint folder and return what they wrote.

Reports that depend on a reference date use ``REPORTING_DATE``, the day
after the last order date the feeds cover, so that runs are reproducible;
the library functions underneath default to the run date instead.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import uuid

from pyspark.sql import DataFrame, SparkSession

from strata.plans import baskets, extracts, models, profiles, quality, reconcile, refresh, reports, silver, sketches, verify
from strata.plans.star import Star
from strata.session import checkpoint_dir
from strata.sources.feeds import feed_path, read_feed, read_feeds, write_csv_feed
from strata.sources.warehouse import Warehouse, default_root, is_folder, source_stamp
from strata.streaming import sales as streams

REPORTING_DATE = dt.date(2025, 1, 1)


def star_of(spark: SparkSession, feeds_dir: str, as_of: dt.date | None = REPORTING_DATE) -> Star:
    """The lazily built star over the feeds in ``feeds_dir``."""
    return Star(read_feeds(spark, feeds_dir), as_of=as_of)


def run_folder(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run's sinks and checkpoints, inside the shared
    checkpoint folder the session names."""
    return f"{checkpoint_dir(spark).rstrip('/')}/strata-runs/{name}-{uuid.uuid4().hex[:12]}"


# -- loads and refreshes ------------------------------------------------------
def bronze_load(spark: SparkSession, feeds_dir: str) -> DataFrame:
    return refresh.bronze_load(spark, feeds_dir, Warehouse(spark, default_root(spark)))


def warehouse_refresh(spark: SparkSession, feeds_dir: str) -> DataFrame:
    store = Warehouse(spark, default_root(spark))
    return refresh.warehouse_refresh(spark, feeds_dir, store, as_of=REPORTING_DATE)


def bronze_load_csv(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Export the feeds as CSV files, load Bronze from those, and profile every column that arrived."""
    folder = run_folder(spark, "csv")
    for name, feed in read_feeds(spark, feeds_dir).items():
        write_csv_feed(feed, folder, name)
    store = Warehouse(spark, default_root(spark))
    refresh.bronze_load(spark, folder, store, fmt="csv")
    return profiles.profile_columns(refresh.bronze_tables(store))


def reconcile_revenue(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Refresh the warehouse, and explain how each month's revenue changes from Bronze to Gold."""
    warehouse_refresh(spark, feeds_dir)
    return reconcile.reconcile_revenue(Warehouse(spark, default_root(spark)))


def validate_feeds(spark: SparkSession, feeds_dir: str) -> DataFrame:
    return refresh.validate_feeds(read_feeds(spark, feeds_dir))


def migrate_sales_dates(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """The sales table with its three date columns as dates; unchanged if they are dates already."""
    stored = spark.read.parquet(feed_path(feeds_dir, "crm_sales_info"))
    return silver.migrate_sales_dates(stored) if silver.needs_date_migration(stored) else stored


# -- Silver and Gold ------------------------------------------------------------
def _load_silver(spark: SparkSession, feeds_dir: str, name: str) -> DataFrame:
    """Overwrite one Silver table from its feed and return the stored table."""
    store = Warehouse(spark, default_root(spark))
    store.create_layers()
    store.overwrite("silver", name, star_of(spark, feeds_dir).silver_table(name))
    return store.read("silver", name)


def _publish_dimension(spark: SparkSession, feeds_dir: str, name: str) -> DataFrame:
    """Overwrite one dimension from the feeds that it depends on, and return the stored table."""
    store = Warehouse(spark, default_root(spark))
    store.create_layers()
    store.overwrite("gold", name, getattr(star_of(spark, feeds_dir), name))
    return store.read("gold", name)


def silver_customers(spark: SparkSession, feeds_dir: str) -> DataFrame:
    return _load_silver(spark, feeds_dir, "crm_cust_info")


def silver_products(spark: SparkSession, feeds_dir: str) -> DataFrame:
    return _load_silver(spark, feeds_dir, "crm_prd_info")


def silver_sales(spark: SparkSession, feeds_dir: str) -> DataFrame:
    return _load_silver(spark, feeds_dir, "crm_sales_info")


def silver_demographics(spark: SparkSession, feeds_dir: str) -> DataFrame:
    return _load_silver(spark, feeds_dir, "erp_cust_az12")


def silver_locations(spark: SparkSession, feeds_dir: str) -> DataFrame:
    return _load_silver(spark, feeds_dir, "erp_loc_a101")


def silver_categories(spark: SparkSession, feeds_dir: str) -> DataFrame:
    return _load_silver(spark, feeds_dir, "erp_px_cat_g1v2")


def dim_customers(spark: SparkSession, feeds_dir: str) -> DataFrame:
    return _publish_dimension(spark, feeds_dir, "dim_customers")


def dim_products(spark: SparkSession, feeds_dir: str) -> DataFrame:
    return _publish_dimension(spark, feeds_dir, "dim_products")


def fact_sales(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Publish both dimensions and the fact together, so that their keys agree."""
    store = Warehouse(spark, default_root(spark))
    store.create_layers()
    refresh.publish_star(store, star_of(spark, feeds_dir))
    return store.read("gold", "fact_sales")


# -- dated extracts and batches ----------------------------------------------------
def _dated_store(spark: SparkSession, job: str, *paths: str) -> Warehouse:
    """A store of its own for a job and the files that it reads.

    Calling the job again goes on from what it stored; other or changed files start afresh.
    """
    return Warehouse(spark, f"{default_root(spark)}-{job}-{source_stamp(spark, *paths)}")


def incremental_refresh(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Carry the warehouse through all dated extracts, and return what each changed in Silver."""
    loads = extracts.read_loads(spark, feeds_dir)
    store = _dated_store(spark, "refresh", *[extracts.loads_path(feeds_dir, name) for name in loads])
    return extracts.incremental_refresh(store, loads)


def daily_quality_trend(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """The quality report of every load date, with the change of each check."""
    return extracts.daily_quality_trend(extracts.read_loads(spark, feeds_dir))


def revenue_restatements(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """How reported monthly revenue changes from one sales extract to the next."""
    return extracts.revenue_restatements(spark.read.parquet(extracts.loads_path(feeds_dir, "crm_sales_info")))


def persistent_dimension_keys(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Surrogate keys of all customers and products in the dated extracts."""
    loads = extracts.read_loads(spark, feeds_dir, ("crm_cust_info", "crm_prd_info"))
    return extracts.extend_keys(_dated_store(spark, "keys", *[extracts.loads_path(feeds_dir, n) for n in loads]), loads)


def customer_history(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Every state of every customer with the load dates between which it held."""
    path = extracts.loads_path(feeds_dir, "crm_cust_info")
    return extracts.extend_customer_history(_dated_store(spark, "history", path), spark.read.parquet(path))


def merge_location_batches(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """The Silver locations after all batches of changed rows."""
    full, batches = feed_path(feeds_dir, "erp_loc_a101"), feed_path(feeds_dir, "erp_loc_batches")
    store = _dated_store(spark, "locations", full, batches)
    return extracts.keep_locations_current(store, read_feed(spark, feeds_dir, "erp_loc_a101"), spark.read.parquet(batches))


# -- quality and verification -------------------------------------------------------
def quality_report(spark: SparkSession, feeds_dir: str) -> DataFrame:
    return quality.quality_report(star_of(spark, feeds_dir))


def repeated_key_rows(spark: SparkSession, feeds_dir: str) -> DataFrame:
    return quality.repeated_key_rows(star_of(spark, feeds_dir))


def orphan_fact_rows(spark: SparkSession, feeds_dir: str) -> DataFrame:
    return quality.orphan_fact_rows(star_of(spark, feeds_dir))


def verify_row_counts(spark: SparkSession, feeds_dir: str) -> DataFrame:
    return verify.verify_row_counts(star_of(spark, feeds_dir))


def verify_join_coverage(spark: SparkSession, feeds_dir: str) -> DataFrame:
    return verify.verify_join_coverage(star_of(spark, feeds_dir))


def verify_missing_keys(spark: SparkSession, feeds_dir: str) -> DataFrame:
    return verify.verify_missing_keys(star_of(spark, feeds_dir).fact_sales)


def sample_customers(spark: SparkSession, feeds_dir: str) -> DataFrame:
    return verify.first_customers(star_of(spark, feeds_dir))


def sample_products(spark: SparkSession, feeds_dir: str) -> DataFrame:
    return verify.first_products(star_of(spark, feeds_dir))


def sample_latest_sales(spark: SparkSession, feeds_dir: str) -> DataFrame:
    return verify.sample_latest_sales(star_of(spark, feeds_dir).fact_sales)


def _check(spark: SparkSession, feeds_dir: str, name: str) -> DataFrame:
    return quality.single_check(star_of(spark, feeds_dir), name)


def dq_bronze_customer_id(spark: SparkSession, feeds_dir: str) -> DataFrame:
    return _check(spark, feeds_dir, "dq_bronze_customer_id")


def dq_bronze_first_name(spark: SparkSession, feeds_dir: str) -> DataFrame:
    return _check(spark, feeds_dir, "dq_bronze_first_name")


def dq_bronze_crm_gender(spark: SparkSession, feeds_dir: str) -> DataFrame:
    return _check(spark, feeds_dir, "dq_bronze_crm_gender")


def dq_bronze_product_name(spark: SparkSession, feeds_dir: str) -> DataFrame:
    return _check(spark, feeds_dir, "dq_bronze_product_name")


def dq_bronze_product_line(spark: SparkSession, feeds_dir: str) -> DataFrame:
    return _check(spark, feeds_dir, "dq_bronze_product_line")


def dq_bronze_product_cost(spark: SparkSession, feeds_dir: str) -> DataFrame:
    return _check(spark, feeds_dir, "dq_bronze_product_cost")


def dq_bronze_product_dates(spark: SparkSession, feeds_dir: str) -> DataFrame:
    return _check(spark, feeds_dir, "dq_bronze_product_dates")


def dq_bronze_order_date(spark: SparkSession, feeds_dir: str) -> DataFrame:
    return _check(spark, feeds_dir, "dq_bronze_order_date")


def dq_bronze_sales_math(spark: SparkSession, feeds_dir: str) -> DataFrame:
    return _check(spark, feeds_dir, "dq_bronze_sales_math")


def dq_bronze_erp_gender(spark: SparkSession, feeds_dir: str) -> DataFrame:
    return _check(spark, feeds_dir, "dq_bronze_erp_gender")


def dq_bronze_country(spark: SparkSession, feeds_dir: str) -> DataFrame:
    return _check(spark, feeds_dir, "dq_bronze_country")


def dq_bronze_category(spark: SparkSession, feeds_dir: str) -> DataFrame:
    return _check(spark, feeds_dir, "dq_bronze_category")


def dq_silver_customer_id(spark: SparkSession, feeds_dir: str) -> DataFrame:
    return _check(spark, feeds_dir, "dq_silver_customer_id")


def dq_silver_create_date(spark: SparkSession, feeds_dir: str) -> DataFrame:
    return _check(spark, feeds_dir, "dq_silver_create_date")


def dq_silver_product_id(spark: SparkSession, feeds_dir: str) -> DataFrame:
    return _check(spark, feeds_dir, "dq_silver_product_id")


def dq_silver_product_cost(spark: SparkSession, feeds_dir: str) -> DataFrame:
    return _check(spark, feeds_dir, "dq_silver_product_cost")


def dq_silver_product_dates(spark: SparkSession, feeds_dir: str) -> DataFrame:
    return _check(spark, feeds_dir, "dq_silver_product_dates")


def dq_silver_order_number(spark: SparkSession, feeds_dir: str) -> DataFrame:
    return _check(spark, feeds_dir, "dq_silver_order_number")


def dq_silver_sales_positive(spark: SparkSession, feeds_dir: str) -> DataFrame:
    return _check(spark, feeds_dir, "dq_silver_sales_positive")


def dq_silver_birthdate(spark: SparkSession, feeds_dir: str) -> DataFrame:
    return _check(spark, feeds_dir, "dq_silver_birthdate")


def dq_silver_country(spark: SparkSession, feeds_dir: str) -> DataFrame:
    return _check(spark, feeds_dir, "dq_silver_country")


def dq_silver_category(spark: SparkSession, feeds_dir: str) -> DataFrame:
    return _check(spark, feeds_dir, "dq_silver_category")


def dq_gold_customer_rows(spark: SparkSession, feeds_dir: str) -> DataFrame:
    return _check(spark, feeds_dir, "dq_gold_customer_rows")


def dq_gold_product_rows(spark: SparkSession, feeds_dir: str) -> DataFrame:
    return _check(spark, feeds_dir, "dq_gold_product_rows")


def dq_gold_sales_rows(spark: SparkSession, feeds_dir: str) -> DataFrame:
    return _check(spark, feeds_dir, "dq_gold_sales_rows")


def dq_gold_orphans(spark: SparkSession, feeds_dir: str) -> DataFrame:
    return _check(spark, feeds_dir, "dq_gold_orphans")


def dq_gold_null_keys(spark: SparkSession, feeds_dir: str) -> DataFrame:
    return _check(spark, feeds_dir, "dq_gold_null_keys")


# -- reports -----------------------------------------------------------------------
def sales_by_month(spark: SparkSession, feeds_dir: str) -> DataFrame:
    star = star_of(spark, feeds_dir)
    return reports.sales_by_month(star.fact_sales, lines=star.sales.count())


def sales_by_category(spark: SparkSession, feeds_dir: str) -> DataFrame:
    return reports.sales_by_category(star_of(spark, feeds_dir).sales_with("category", "subcategory"))


def sales_by_country(spark: SparkSession, feeds_dir: str) -> DataFrame:
    star = star_of(spark, feeds_dir)
    return reports.sales_by_country(star.sales_with("country"), lines=star.sales.count())


def sales_by_customer_profile(spark: SparkSession, feeds_dir: str) -> DataFrame:
    star = star_of(spark, feeds_dir)
    return reports.sales_by_customer_profile(star.sales_with("gender", "marital_status"), lines=star.sales.count())


def customer_lifetime_value(spark: SparkSession, feeds_dir: str) -> DataFrame:
    star = star_of(spark, feeds_dir)
    return reports.customer_lifetime_value(star.fact_sales, star.dim_customers, lines=star.sales.count())


def top_customers(spark: SparkSession, feeds_dir: str) -> DataFrame:
    star = star_of(spark, feeds_dir)
    return reports.top_customers(star.fact_sales, star.dim_customers)


def top_products_per_category(spark: SparkSession, feeds_dir: str) -> DataFrame:
    star = star_of(spark, feeds_dir)
    return reports.top_products_per_category(star.fact_sales, star.dim_products)


def order_totals(spark: SparkSession, feeds_dir: str) -> DataFrame:
    star = star_of(spark, feeds_dir)
    return reports.order_totals(star.fact_sales, lines=star.sales.count())


def order_backlog(spark: SparkSession, feeds_dir: str) -> DataFrame:
    return reports.order_backlog(star_of(spark, feeds_dir).sales)


def shipping_lead_times(spark: SparkSession, feeds_dir: str) -> DataFrame:
    return reports.shipping_lead_times(star_of(spark, feeds_dir).fact_sales)


def customer_age_bands(spark: SparkSession, feeds_dir: str) -> DataFrame:
    star = star_of(spark, feeds_dir)
    return reports.customer_age_bands(star.sales_with("birthdate"), REPORTING_DATE, lines=star.sales.count())


def rfm_scores(spark: SparkSession, feeds_dir: str) -> DataFrame:
    star = star_of(spark, feeds_dir)
    return reports.rfm_scores(star.fact_sales, REPORTING_DATE, lines=star.sales.count())


def cohort_retention(spark: SparkSession, feeds_dir: str) -> DataFrame:
    return reports.cohort_retention(star_of(spark, feeds_dir).fact_sales)


def category_growth_by_year(spark: SparkSession, feeds_dir: str) -> DataFrame:
    return reports.category_growth_by_year(star_of(spark, feeds_dir).sales_with("category"))


def running_monthly_revenue(spark: SparkSession, feeds_dir: str) -> DataFrame:
    return reports.running_monthly_revenue(star_of(spark, feeds_dir).fact_sales)


def fact_sales_as_of(spark: SparkSession, feeds_dir: str) -> DataFrame:
    star = star_of(spark, feeds_dir)
    return reports.fact_sales_as_of(star.sales, star.products, star.dim_customers)


def category_margin(spark: SparkSession, feeds_dir: str) -> DataFrame:
    return reports.category_margin(star_of(spark, feeds_dir).sales_with("category", "cost"))


def product_abc_classes(spark: SparkSession, feeds_dir: str) -> DataFrame:
    star = star_of(spark, feeds_dir)
    return reports.product_abc_classes(star.fact_sales, star.dim_products)


def product_pair_affinity(spark: SparkSession, feeds_dir: str) -> DataFrame:
    return baskets.product_pair_affinity(star_of(spark, feeds_dir).sales)


def customers_without_sales(spark: SparkSession, feeds_dir: str) -> DataFrame:
    star = star_of(spark, feeds_dir)
    return reports.customers_without_sales(star.fact_sales, star.dim_customers)


# -- streams -----------------------------------------------------------------------
def _stream_of(spark: SparkSession, feeds_dir: str, name: str) -> tuple[str, str, str]:
    """Source folder, file filter, and the folder that keeps a stream's table and progress.

    The next call goes on where this one ends. Streams take a file once, so a feed
    stored as one file starts afresh when lines are added to that file.
    """
    feed = feed_path(feeds_dir, "crm_sales_info")
    folder = is_folder(spark, feed)
    source, files = streams.feed_source(feed, folder)
    kept = hashlib.sha256(feed.encode()).hexdigest()[:12] if folder else source_stamp(spark, feed)
    return source, files, f"{checkpoint_dir(spark).rstrip('/')}/strata-streams/{name}-{kept}"


def stream_silver_sales(spark: SparkSession, feeds_dir: str) -> DataFrame:
    source, files, run = _stream_of(spark, feeds_dir, "stream_silver_sales")
    return streams.stream_silver_sales(spark, source, f"{run}/table", f"{run}/checkpoint", files)


def stream_fact_sales(spark: SparkSession, feeds_dir: str) -> DataFrame:
    star = star_of(spark, feeds_dir)
    source, files, run = _stream_of(spark, feeds_dir, "stream_fact_sales")
    # Publish the dimensions once; every micro-batch then reads the stored rows.
    products = reports.materialised(star.dim_products)
    customers = reports.materialised(star.dim_customers)
    return streams.stream_fact_sales(
        spark, source, products, customers, f"{run}/table", f"{run}/checkpoint", files
    )


def stream_daily_revenue(spark: SparkSession, feeds_dir: str) -> DataFrame:
    source, files, run = _stream_of(spark, feeds_dir, "stream_daily_revenue")
    return streams.stream_daily_revenue(spark, source, f"{run}/table", f"{run}/checkpoint", files)


# -- approximate answers and models -------------------------------------------------
def approx_distinct_customers_by_month(spark: SparkSession, feeds_dir: str) -> DataFrame:
    return sketches.approx_distinct_customers_by_month(star_of(spark, feeds_dir).fact_sales)


def approx_sales_quantiles_by_category(spark: SparkSession, feeds_dir: str) -> DataFrame:
    return sketches.approx_sales_quantiles_by_category(star_of(spark, feeds_dir).sales_with("category"))


def approx_top_products(spark: SparkSession, feeds_dir: str) -> DataFrame:
    return sketches.approx_top_products(star_of(spark, feeds_dir).sales)


def kmeans_customer_segments(spark: SparkSession, feeds_dir: str) -> DataFrame:
    star = star_of(spark, feeds_dir)
    return models.kmeans_customer_segments(star.fact_sales, REPORTING_DATE, lines=star.sales.count())


def monthly_sales_forecast(spark: SparkSession, feeds_dir: str) -> DataFrame:
    return models.monthly_sales_forecast(star_of(spark, feeds_dir).sales_with("category"), as_of=REPORTING_DATE)


def recommend_products(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Products to offer each customer, over the stored fact and its dimensions."""
    fact = fact_sales(spark, feeds_dir)
    return models.recommend_products(fact, Warehouse(spark, default_root(spark)).read("gold", "dim_products"))


def customer_churn_model(spark: SparkSession, feeds_dir: str) -> DataFrame:
    star = star_of(spark, feeds_dir)
    return models.customer_churn_model(star.fact_sales, REPORTING_DATE, lines=star.sales.count())


# -- single-rule profiles over whole tables -------------------------------------

def decode_marital_status(spark: SparkSession, feeds_dir: str) -> DataFrame:
    return profiles.decode_marital_status(star_of(spark, feeds_dir))


def decode_crm_gender(spark: SparkSession, feeds_dir: str) -> DataFrame:
    return profiles.decode_crm_gender(star_of(spark, feeds_dir))


def decode_erp_gender(spark: SparkSession, feeds_dir: str) -> DataFrame:
    return profiles.decode_erp_gender(star_of(spark, feeds_dir))


def decode_product_line(spark: SparkSession, feeds_dir: str) -> DataFrame:
    return profiles.decode_product_line(star_of(spark, feeds_dir))


def standardize_country(spark: SparkSession, feeds_dir: str) -> DataFrame:
    return profiles.standardize_country(star_of(spark, feeds_dir))


def split_product_key(spark: SparkSession, feeds_dir: str) -> DataFrame:
    return profiles.split_product_key(star_of(spark, feeds_dir))


def default_cost(spark: SparkSession, feeds_dir: str) -> DataFrame:
    return profiles.default_cost(star_of(spark, feeds_dir))


def parse_int_dates(spark: SparkSession, feeds_dir: str) -> DataFrame:
    return profiles.parse_int_dates(star_of(spark, feeds_dir))


def repair_sales(spark: SparkSession, feeds_dir: str) -> DataFrame:
    return profiles.repair_sales(star_of(spark, feeds_dir))


def repair_price(spark: SparkSession, feeds_dir: str) -> DataFrame:
    return profiles.repair_price(star_of(spark, feeds_dir))


def strip_key_prefix(spark: SparkSession, feeds_dir: str) -> DataFrame:
    return profiles.strip_key_prefix(star_of(spark, feeds_dir))


def strip_key_separators(spark: SparkSession, feeds_dir: str) -> DataFrame:
    return profiles.strip_key_separators(star_of(spark, feeds_dir))


def null_future_date(spark: SparkSession, feeds_dir: str) -> DataFrame:
    return profiles.null_future_date(star_of(spark, feeds_dir))


def normalize_category(spark: SparkSession, feeds_dir: str) -> DataFrame:
    return profiles.normalize_category(star_of(spark, feeds_dir))


def resolve_gender(spark: SparkSession, feeds_dir: str) -> DataFrame:
    return profiles.resolve_gender(star_of(spark, feeds_dir))


def default_unknown(spark: SparkSession, feeds_dir: str) -> DataFrame:
    return profiles.default_unknown(star_of(spark, feeds_dir))


def join_demographics(spark: SparkSession, feeds_dir: str) -> DataFrame:
    return profiles.join_demographics(star_of(spark, feeds_dir))


def join_location(spark: SparkSession, feeds_dir: str) -> DataFrame:
    return profiles.join_location(star_of(spark, feeds_dir))


def join_category(spark: SparkSession, feeds_dir: str) -> DataFrame:
    return profiles.join_category(star_of(spark, feeds_dir))


def lookup_product_key(spark: SparkSession, feeds_dir: str) -> DataFrame:
    return profiles.lookup_product_key(star_of(spark, feeds_dir))


def lookup_customer_key(spark: SparkSession, feeds_dir: str) -> DataFrame:
    return profiles.lookup_customer_key(star_of(spark, feeds_dir))


def semi_join_duplicates(spark: SparkSession, feeds_dir: str) -> DataFrame:
    return profiles.semi_join_duplicates(star_of(spark, feeds_dir))


def dedup_latest(spark: SparkSession, feeds_dir: str) -> DataFrame:
    return profiles.dedup_latest(star_of(spark, feeds_dir))


def derive_end_dates(spark: SparkSession, feeds_dir: str) -> DataFrame:
    return profiles.derive_end_dates(star_of(spark, feeds_dir))


def customer_surrogate_key(spark: SparkSession, feeds_dir: str) -> DataFrame:
    return profiles.customer_surrogate_key(star_of(spark, feeds_dir))


def product_surrogate_key(spark: SparkSession, feeds_dir: str) -> DataFrame:
    return profiles.product_surrogate_key(star_of(spark, feeds_dir))


def count_rows(spark: SparkSession, feeds_dir: str) -> DataFrame:
    return profiles.count_rows(star_of(spark, feeds_dir))


def count_non_null(spark: SparkSession, feeds_dir: str) -> DataFrame:
    return profiles.count_non_null(star_of(spark, feeds_dir))


def conditional_sum(spark: SparkSession, feeds_dir: str) -> DataFrame:
    return profiles.conditional_sum(star_of(spark, feeds_dir))


def group_having(spark: SparkSession, feeds_dir: str) -> DataFrame:
    return profiles.group_having(star_of(spark, feeds_dir))


def join_orphan_rows(spark: SparkSession, feeds_dir: str) -> DataFrame:
    return quality.orphan_fact_rows(star_of(spark, feeds_dir))
