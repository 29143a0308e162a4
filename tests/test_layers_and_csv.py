"""CSV feeds that keep every value, revenue across the layers, quality over time, and merges that stop half-way."""

from __future__ import annotations

import os
import shutil

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from strata import jobs
from strata.plans import merges, quality, reconcile, silver
from strata.sources.feeds import FEEDS, read_feed, write_csv_feed
from strata.sources.warehouse import Warehouse
from tests.conftest import data_dir
from tests.oracle import assert_same_rows, duck, rows_of_spark

# Made up: text that CSV must quote, or that looks like NULL, empty text or a line of its own.
ODD_TEXTS = [None, "", " ", " a ", "a,b", 'say "hi"', '"', '""', "two\nlines", "cr\r\nlf", "\r", "\n", "\\", '\\"', "é,ß\t日", "#x", "null"]


def test_csv_keeps_every_value(spark, scratch):
    rows = [(a, b) for a in ODD_TEXTS for b in ODD_TEXTS]
    df = spark.createDataFrame(rows, FEEDS["erp_loc_a101"].schema).repartition(3)
    write_csv_feed(df, scratch, "erp_loc_a101")
    assert rows_of_spark(read_feed(spark, scratch, "erp_loc_a101", "csv")) == rows_of_spark(df)


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_bronze_from_csv_profiles_like_the_feeds(spark, name):
    con, parts = duck(data_dir(name)), []
    for table, spec in FEEDS.items():
        for f in spec.schema.fields:
            empty = f"count(*) FILTER (WHERE {f.name} = '')" if f.dataType.typeName() == "string" else "0"
            parts.append(
                f"SELECT '{table}', '{f.name}', count(*), count(*) - count({f.name}), {empty}, count(DISTINCT {f.name}),"
                f" coalesce(sum(length({f.name}::VARCHAR)), 0)::BIGINT FROM {table}"
            )
    assert_same_rows(jobs.bronze_load_csv(spark, data_dir(name)), con, " UNION ALL ".join(parts))


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_revenue_is_explained_in_every_month(spark, name):
    got = jobs.reconcile_revenue(spark, data_dir(name))
    assert_same_rows(got, duck(data_dir(name)), reconcile.RECONCILE_REVENUE_SQL)
    for r in got.collect():
        assert r.raw_revenue + r.repair_effect + r.fan_out_effect == r.gold_revenue


@pytest.mark.parametrize("stops_at", [merges.CUSTOMER_STATE, merges.CUSTOMERS])
def test_customer_merge_that_stopped_runs_again(spark, scratch, monkeypatch, stops_at):
    raw = read_feed(spark, data_dir("odd"), "crm_cust_info")
    first, second = raw.where("cst_id % 2 = 0 OR cst_id IS NULL"), raw.where("cst_id % 2 = 1 OR cst_id % 3 = 0")
    store, commit = Warehouse(spark, scratch), Warehouse.commit_version
    merges.merge_customer_batch(store, first)

    def stop(self, layer, name, *rest, **more):
        if name == stops_at:
            raise RuntimeError("stopped")
        commit(self, layer, name, *rest, **more)

    monkeypatch.setattr(Warehouse, "commit_version", stop)
    with pytest.raises(RuntimeError, match="stopped"):
        merges.merge_customer_batch(store, second)
    monkeypatch.undo()
    assert rows_of_spark(store.read("silver", "crm_cust_info")) == rows_of_spark(silver.silver_customers(first))
    merges.merge_customer_batch(Warehouse(spark, scratch), second)
    assert rows_of_spark(store.read("silver", "crm_cust_info")) == rows_of_spark(silver.silver_customers(raw))


def test_lines_added_to_a_single_file_feed_arrive_once(spark, scratch):
    feeds = os.path.join(scratch, "feeds")
    os.makedirs(feeds)
    table = pq.read_table(os.path.join(data_dir("sf0.001"), "crm_sales_info.parquet"))
    path = os.path.join(feeds, "crm_sales_info.parquet")
    pq.write_table(table, path)
    assert jobs.stream_silver_sales(spark, feeds).count() == table.num_rows
    pq.write_table(pa.concat_tables([table, table.slice(0, 500)]), path)
    for _ in range(2):
        assert jobs.stream_silver_sales(spark, feeds).count() == table.num_rows + 500


def test_a_dimension_reads_only_its_own_feeds(spark, scratch):
    for name in ("crm_cust_info", "erp_cust_az12", "erp_loc_a101"):
        shutil.copy(os.path.join(data_dir("odd"), f"{name}.parquet"), scratch)
    for name in ("crm_prd_info", "crm_sales_info", "erp_px_cat_g1v2"):
        spark.createDataFrame([], FEEDS[name].schema).write.parquet(os.path.join(scratch, f"{name}.parquet"))
    bad = spark.createDataFrame([(1, "AC-BR-X", "n", "no number", "M", "01-01-2020", None)], FEEDS["crm_prd_info"].schema)
    bad.write.mode("append").parquet(os.path.join(scratch, "crm_prd_info.parquet"))
    assert jobs.dim_customers(spark, scratch).count() > 0
