"""Merges and streams converge to the batch loads, whatever the arrival
order, and survive repeats and restarts."""

from __future__ import annotations

import os
import shutil
import tempfile

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from strata.plans import merges, silver
from strata.plans.star import Star
from strata.sources.feeds import read_feed, read_feeds
from strata.sources.warehouse import Warehouse
from strata.streaming import sales as streams
from tests.conftest import data_dir
from tests.oracle import rows_of_spark


def _batches(df, n):
    tagged = df.withColumn("_b", F.pmod(F.xxhash64(*df.columns), F.lit(n)))
    return [tagged.filter(F.col("_b") == i).drop("_b") for i in range(n)]


@pytest.mark.parametrize("order", [[0, 1, 2], [2, 0, 1, 2]])
def test_customer_upsert_converges(spark, scratch, order):
    raw = read_feed(spark, data_dir("odd"), "crm_cust_info")
    store = Warehouse(spark, os.path.join(scratch, "wh"))
    parts = _batches(raw, 3)
    for i in order:
        merged = merges.merge_customer_batch(store, parts[i])
    assert rows_of_spark(merged) == rows_of_spark(silver.silver_customers(raw))


def test_product_merge_converges_and_applies_each_batch_once(spark, scratch):
    raw = read_feed(spark, data_dir("odd"), "crm_prd_info")
    store = Warehouse(spark, os.path.join(scratch, "wh"))
    parts = _batches(raw, 3)
    for i in [1, 0, 1, 2]:
        merged = merges.merge_product_batch(store, parts[i], f"b{i}")
    assert rows_of_spark(merged) == rows_of_spark(silver.silver_products(raw))


def _split_sales_files(spark, src_dir: str, out_dir: str, parts: int) -> None:
    table = pq.read_table(os.path.join(src_dir, "crm_sales_info.parquet"))
    step = max(1, (table.num_rows + parts - 1) // parts)
    os.makedirs(out_dir, exist_ok=True)
    # Late files first: arrival order is not date order.
    for i, start in enumerate(reversed(range(0, table.num_rows, step))):
        pq.write_table(table.slice(start, step), os.path.join(out_dir, f"part-{i:03d}.parquet"))


def test_silver_stream_restarts_without_loss_or_duplicates(spark, scratch):
    landing = os.path.join(scratch, "landing")
    feeds = data_dir("sf0.001")
    all_files = os.path.join(scratch, "all")
    _split_sales_files(spark, feeds, all_files, 4)
    names = sorted(os.listdir(all_files))
    os.makedirs(landing)
    for name in names[:2]:
        shutil.copy(os.path.join(all_files, name), landing)
    sink, ckpt = os.path.join(scratch, "sink"), os.path.join(scratch, "ckpt")
    streams.stream_silver_sales(spark, landing, sink, ckpt)
    for name in names[2:]:
        shutil.copy(os.path.join(all_files, name), landing)
    # Restart from the same checkpoint, twice.
    streams.stream_silver_sales(spark, landing, sink, ckpt)
    result = streams.stream_silver_sales(spark, landing, sink, ckpt)
    expected = silver.silver_sales(read_feed(spark, feeds, "crm_sales_info"))
    assert rows_of_spark(result) == rows_of_spark(expected)


def test_daily_revenue_stream_updates_late_days(spark, scratch):
    feeds = data_dir("sf0.001")
    landing = os.path.join(scratch, "landing")
    _split_sales_files(spark, feeds, landing, 3)
    sink, ckpt = os.path.join(scratch, "sink"), os.path.join(scratch, "ckpt")
    result = streams.stream_daily_revenue(spark, landing, sink, ckpt)
    expected = streams.daily_totals(silver.silver_sales(read_feed(spark, feeds, "crm_sales_info")))
    assert rows_of_spark(result) == rows_of_spark(expected)


def test_fact_stream_equals_batch_fact(spark, scratch):
    feeds = data_dir("sf0.001")
    landing = os.path.join(scratch, "landing")
    _split_sales_files(spark, feeds, landing, 2)
    star = Star(read_feeds(spark, feeds))
    sink, ckpt = os.path.join(scratch, "sink"), os.path.join(scratch, "ckpt")
    result = streams.stream_fact_sales(spark, landing, star.dim_products, star.dim_customers, sink, ckpt)
    assert rows_of_spark(result) == rows_of_spark(star.fact_sales)


def test_tempdir_fixture_is_fresh(scratch):
    assert os.listdir(scratch) == [] and tempfile.gettempdir()


def test_continuous_stream_resumes_after_stop(spark, scratch):
    feeds = data_dir("sf0.001")
    all_files = os.path.join(scratch, "all")
    _split_sales_files(spark, feeds, all_files, 2)
    landing = os.path.join(scratch, "landing")
    os.makedirs(landing)
    names = sorted(os.listdir(all_files))
    shutil.copy(os.path.join(all_files, names[0]), landing)
    sink, ckpt = os.path.join(scratch, "sink"), os.path.join(scratch, "ckpt")
    query = streams.start_silver_sales(spark, landing, sink, ckpt, trigger_interval="1 second")
    query.processAllAvailable()
    query.stop()
    shutil.copy(os.path.join(all_files, names[1]), landing)
    query = streams.start_silver_sales(spark, landing, sink, ckpt, trigger_interval="1 second")
    query.processAllAvailable()
    query.stop()
    expected = silver.silver_sales(read_feed(spark, feeds, "crm_sales_info"))
    assert rows_of_spark(spark.read.parquet(sink)) == rows_of_spark(expected)
