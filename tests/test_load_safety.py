"""Loads, checks and streams keep their promises on odd layouts and after failures. All rows here are made up."""

from __future__ import annotations

import datetime as dt
import os
import shutil

import pytest
from pyspark.sql import functions as F

from strata import jobs
from strata.operators.history import derive_end_dates
from strata.plans import baskets, quality
from strata.plans.star import Star
from strata.sources.feeds import FEEDS, read_feed, read_feeds
from strata.sources.warehouse import Warehouse
from tests.conftest import data_dir


def test_null_keys_have_successors_on_both_paths(spark):
    rows = [(None, dt.date(2020, 1, d)) for d in range(1, 9)]
    df = spark.createDataFrame(rows, "k string, s date")
    for per_bucket in (1, 100):
        ends = derive_end_dates(df, "k", "s", ["s"], end="e", rows_per_bucket=per_bucket).collect()
        assert sum(r.e is None for r in ends) == 1


def test_feeds_bind_by_position_and_check_types(spark, scratch):
    feed = spark.createDataFrame([("CX-1", "DE")], "anything string, else string")
    feed.write.parquet(f"{scratch}/erp_loc_a101.parquet")
    assert read_feed(spark, scratch, "erp_loc_a101").first().asDict() == {"cid": "CX-1", "cntry": "DE"}
    spark.createDataFrame([("M", 3, "x")], "cid string, bdate int, gen string").write.parquet(f"{scratch}/erp_cust_az12.parquet")
    with pytest.raises(ValueError, match="types"):
        read_feed(spark, scratch, "erp_cust_az12")


def test_a_check_reads_only_its_own_tables(spark):
    raw = read_feeds(spark, data_dir("sf0.001"))
    want = quality.single_check(Star(raw, as_of="2025-01-01"), "dq_bronze_country").collect()
    broken = {n: df if n == "erp_loc_a101" else df.select(*[F.raise_error(F.lit(n)).alias(c) for c in df.columns]) for n, df in raw.items()}
    assert quality.single_check(Star(broken, as_of="2025-01-01"), "dq_bronze_country").collect() == want


def test_silver_checks_count_dirty_rows(spark):
    raw = read_feeds(spark, data_dir("sf0.001"))
    star = Star(raw)
    customers = star.customers.limit(1)
    categories = spark.createDataFrame([("A_B", " toys", "X", "YES")], star.categories.schema)
    dirty = Star(raw, silver_overrides={"crm_cust_info": customers.unionByName(customers), "erp_px_cat_g1v2": categories})
    assert quality.single_check(dirty, "dq_silver_customer_id").first().error_count == 2
    assert quality.single_check(dirty, "dq_silver_category").first().error_count == 1


def test_versions_of_a_failed_load_stay_invisible(spark, scratch):
    store = Warehouse(spark, f"{scratch}/wh")
    store.create_layers()
    store.overwrite("bronze", "made_up", spark.range(3).select("id"))
    store.write_version("bronze", "made_up", spark.range(99).select("id"))  # written, never committed
    spark.sql("DROP TABLE bronze.made_up")
    store.create_table("bronze", "made_up", spark.range(1).schema)
    assert store.read("bronze", "made_up").count() == 3
    spark.sql("DROP TABLE bronze.made_up")


def test_stream_reads_a_folder_of_files_and_resumes(spark, scratch):
    for name in FEEDS:
        if name != "crm_sales_info":
            shutil.copy(os.path.join(data_dir("sf0.001"), f"{name}.parquet"), scratch)
    sales = read_feed(spark, data_dir("sf0.001"), "crm_sales_info")
    sales.repartition(3).write.parquet(f"{scratch}/crm_sales_info.parquet")
    n = sales.count()
    assert jobs.stream_silver_sales(spark, scratch).count() == n
    sales.limit(10).write.mode("append").parquet(f"{scratch}/crm_sales_info.parquet")
    assert jobs.stream_silver_sales(spark, scratch).count() == n + 10


def test_migrated_dates_stay(spark, scratch):
    once = jobs.migrate_sales_dates(spark, data_dir("sf0.001"))
    once.write.parquet(f"{scratch}/crm_sales_info.parquet")
    again = jobs.migrate_sales_dates(spark, scratch)
    assert again.schema == once.schema
    assert again.exceptAll(once).count() == 0


@pytest.mark.parametrize("piece", [7, 500])
def test_large_orders_give_each_pair_once(spark, monkeypatch, piece):
    monkeypatch.setattr(baskets, "LINES_PER_PIECE", piece)
    orders = spark.range(20).select(F.col("id").cast("string").alias("sls_ord_num"))
    products = spark.range(40).select(F.format_string("p%02d", "id").alias("sls_prd_key"))
    pairs = baskets.product_pair_affinity(orders.join(products)).collect()
    assert len(pairs) == 780
    assert {(r.orders_together, r.support, r.lift) for r in pairs} == {(20, 1.0, 1.0)}
