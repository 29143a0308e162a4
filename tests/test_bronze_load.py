"""Bronze loads: declared schemas, bounded strings, replace-on-rerun, and a
failed load that leaves the previous tables in place."""

from __future__ import annotations

import os

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from strata.plans import refresh
from strata.sources.feeds import FEEDS, read_feed
from strata.sources.warehouse import Warehouse
from tests.conftest import data_dir

FEED_NAMES = list(FEEDS)


def _copy_feeds(src: str, dst: str, override: dict[str, pa.Table] | None = None) -> None:
    os.makedirs(dst, exist_ok=True)
    for name in FEED_NAMES:
        table = (override or {}).get(name) or pq.read_table(os.path.join(src, f"{name}.parquet"))
        pq.write_table(table, os.path.join(dst, f"{name}.parquet"))


def _counts(df) -> dict[str, int]:
    return {r.table_name: r.row_count for r in df.collect()}


def test_rerun_replaces_and_bad_value_keeps_previous(spark, scratch):
    store = Warehouse(spark, os.path.join(scratch, "wh"))
    good = os.path.join(scratch, "good")
    _copy_feeds(data_dir("sf0.001"), good)
    first = _counts(refresh.bronze_load(spark, good, store))
    second = _counts(refresh.bronze_load(spark, good, store))
    assert first == second
    assert {n: store.read("bronze", n).count() for n in FEED_NAMES} == first

    # A 51-character first name (made up for the test) must fail the load.
    cust = pq.read_table(os.path.join(good, "crm_cust_info.parquet"))
    names = cust.column("cst_firstname").to_pylist()
    names[0] = "x" * 51
    bad_cust = cust.set_column(cust.schema.get_field_index("cst_firstname"), "cst_firstname", pa.array(names))
    bad = os.path.join(scratch, "bad")
    _copy_feeds(data_dir("odd"), bad, {"crm_cust_info": bad_cust})
    with pytest.raises(Exception):
        refresh.bronze_load(spark, bad, store)
    assert store.read("bronze", "crm_cust_info").count() == first["crm_cust_info"]


def test_fifty_characters_with_non_ascii_letters_fit(spark, scratch):
    cust = pq.read_table(os.path.join(data_dir("sf0.001"), "crm_cust_info.parquet"))
    names = cust.column("cst_lastname").to_pylist()
    names[0] = "é" * 50  # 50 characters, 100 bytes
    fixed = cust.set_column(cust.schema.get_field_index("cst_lastname"), "cst_lastname", pa.array(names))
    feeds = os.path.join(scratch, "feeds")
    _copy_feeds(data_dir("sf0.001"), feeds, {"crm_cust_info": fixed})
    store = Warehouse(spark, os.path.join(scratch, "wh"))
    refresh.bronze_load(spark, feeds, store)
    assert store.read("bronze", "crm_cust_info").filter("cst_lastname = repeat('é', 50)").count() == 1


def _write_csv(folder: str, body: bytes) -> str:
    path = os.path.join(folder, "source_erp")
    os.makedirs(path, exist_ok=True)
    with open(os.path.join(path, "LOC_A101.csv"), "wb") as fh:
        fh.write(body)
    return folder


def test_csv_feed_edge_cases(spark, scratch):
    body = b'CID,CNTRY\r\nCX-1,Germany \r\nCX-2,"Say ""hi"""\r\nCX-3,\r\nCX-4,""\r\n'
    df = read_feed(spark, _write_csv(scratch, body), "erp_loc_a101", fmt="csv")
    rows = sorted((r.cid, r.cntry) for r in df.collect())
    assert rows == [("CX-1", "Germany "), ("CX-2", 'Say "hi"'), ("CX-3", None), ("CX-4", "")]


@pytest.mark.parametrize("body", [b"CID,CNTRY\nCX-1\n", b"cid,cntry\nCX-1,DE,extra\n"])
def test_csv_feed_malformed_rows_fail(spark, scratch, body):
    df = read_feed(spark, _write_csv(scratch, body), "erp_loc_a101", fmt="csv")
    with pytest.raises(Exception):
        df.collect()


def test_csv_text_in_integer_column_fails(spark, scratch):
    folder = os.path.join(scratch, "feeds")
    os.makedirs(os.path.join(folder, "source_crm"))
    with open(os.path.join(folder, "source_crm", "sales_details.csv"), "wb") as fh:
        fh.write(b"a,b,c,d,e,f,g,h,i\nSO1,P1,abc,20200101,20200102,20200103,10,1,10\n")
    with pytest.raises(Exception):
        read_feed(spark, folder, "crm_sales_info", fmt="csv").collect()


def test_failed_feed_leaves_every_bronze_table_as_it_was(spark, scratch):
    store = Warehouse(spark, os.path.join(scratch, "wh"))
    good = os.path.join(scratch, "good")
    _copy_feeds(data_dir("sf0.001"), good)
    first = _counts(refresh.bronze_load(spark, good, store))
    # Different, valid feeds, except for one made-up over-long category id.
    cat = pq.read_table(os.path.join(data_dir("odd"), "erp_px_cat_g1v2.parquet"))
    ids = cat.column("id").to_pylist()
    ids[-1] = "y" * 60
    bad_cat = cat.set_column(cat.schema.get_field_index("id"), "id", pa.array(ids))
    bad = os.path.join(scratch, "bad")
    _copy_feeds(data_dir("odd"), bad, {"erp_px_cat_g1v2": bad_cat})
    with pytest.raises(Exception):
        refresh.bronze_load(spark, bad, store)
    assert {n: store.read("bronze", n).count() for n in FEED_NAMES} == first


def test_insert_binds_by_position_and_casts(spark, scratch):
    from pyspark.sql import types as T

    store = Warehouse(spark, os.path.join(scratch, "wh"))
    store.create_layers()
    schema = T.StructType([T.StructField("a", T.LongType()), T.StructField("b", T.StringType())])
    store.create_table("silver", "pairs", schema)
    rows = spark.createDataFrame([(1, 7), (2, 8)], "x int, y int")
    assert store.insert_by_position("silver", "pairs", rows) == 2
    got = store.read("silver", "pairs")
    assert got.schema == schema
    assert sorted(got.collect()) == [(1, "7"), (2, "8")]
    with pytest.raises(ValueError):
        store.insert_by_position("silver", "pairs", rows.select("x"))


def test_star_views_answer_sql(spark):
    from strata.plans.star import Star
    from strata.sources.feeds import read_feeds

    star = Star(read_feeds(spark, data_dir("sf0.001")))
    names = star.register_views("v_")
    assert "v_fact_sales" in names
    n = spark.sql("SELECT count(*) FROM v_fact_sales").first()[0]
    assert n == star.fact_sales.count()
