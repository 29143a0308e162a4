"""Erased customers leave no trace, bad rows are set aside, and daily backlog and restated revenue add up."""

from __future__ import annotations

import glob
import os

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from strata import jobs
from strata.plans import erasure, refresh, reports
from strata.sources.feeds import FEEDS, read_feeds
from strata.sources.warehouse import Warehouse
from tests.conftest import data_dir
from tests.oracle import assert_same_rows, duck, rows_of_spark

TODAY = "2025-01-01"


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_erasure(spark, scratch, name):
    store = Warehouse(spark, scratch)
    refresh.warehouse_refresh(spark, data_dir(name), store, as_of=TODAY)
    revenue = store.read("silver", "crm_sales_info").agg(F.sum("sls_sales")).first()[0]
    requests = store.read("bronze", "crm_cust_info").where("cst_id % 20 = 0").select("cst_id").checkpoint()
    got = {(r[0], r[1]): tuple(r[2:]) for r in erasure.erase_customers(store, requests, as_of=TODAY).collect()}

    con = duck(data_dir(name))
    con.execute("CREATE TABLE ids AS SELECT DISTINCT cst_id AS id FROM crm_cust_info WHERE cst_id % 20 = 0")
    con.execute("CREATE TABLE numbers AS SELECT DISTINCT trim(cst_key) AS n FROM crm_cust_info WHERE cst_id IN (FROM ids)")
    before = dict(((r[0], r[1]), r[3]) for r in con.execute(refresh.WAREHOUSE_REFRESH_SQL).fetchall())
    cleared = con.execute("SELECT count(*) FROM crm_sales_info WHERE sls_cust_id IN (FROM ids)").fetchone()[0]
    for table, kept in {
        "crm_cust_info": "SELECT * FROM crm_cust_info WHERE (cst_id IS NULL OR cst_id NOT IN (FROM ids)) AND trim(cst_key) NOT IN (FROM numbers)",
        "erp_cust_az12": "SELECT * FROM erp_cust_az12 WHERE CASE WHEN cid LIKE 'NAS%' THEN substr(cid, 4) ELSE cid END NOT IN (FROM numbers)",
        "erp_loc_a101": "SELECT * FROM erp_loc_a101 WHERE replace(cid, '-', '') NOT IN (FROM numbers)",
        "crm_sales_info": "SELECT * REPLACE (CASE WHEN sls_cust_id NOT IN (FROM ids) THEN sls_cust_id END AS sls_cust_id) FROM crm_sales_info",
    }.items():
        con.execute(f"CREATE TABLE kept AS {kept}; DROP VIEW {table}; ALTER TABLE kept RENAME TO {table}")
    after = dict(((r[0], r[1]), r[3]) for r in con.execute(refresh.WAREHOUSE_REFRESH_SQL).fetchall())
    assert got == {t: (before[t], after[t], cleared if t[1] == "crm_sales_info" else 0) for t in before}
    assert store.read("silver", "crm_sales_info").agg(F.sum("sls_sales")).first()[0] == revenue

    # No stored file holds a requested customer's number or id any more.
    numbers = pa.array([r[0] for r in con.execute("FROM numbers").fetchall()])
    for path in glob.glob(os.path.join(scratch, "**", "*.parquet"), recursive=True):
        table = pq.read_table(path, partitioning=None)
        for column in {"cst_key", "cid", "customer_number"} & set(table.column_names):
            plain = pc.replace_substring(pc.replace_substring_regex(pc.utf8_trim(table[column], " "), "^NAS", ""), "-", "")
            assert not pc.any(pc.is_in(plain, numbers)).as_py(), path
        for column in {"cst_id", "customer_id"} & set(table.column_names):
            assert not any(i % 20 == 0 for i in table[column].to_pylist() if i is not None), path

    again = erasure.erase_customers(store, requests, as_of=TODAY).collect()
    assert all(r.rows_before == r.rows_after == after[r[0], r[1]] and r.ids_cleared == 0 for r in again)


def test_erasure_names_copies_of_earlier_runs(spark, scratch):
    refresh.warehouse_refresh(spark, data_dir("sf0.001"), Warehouse(spark, scratch), as_of=TODAY)
    later = Warehouse(spark, scratch)
    with pytest.raises(RuntimeError, match="crm_cust_info"):
        erasure.erase_customers(later, spark.createDataFrame([(20,)], "cst_id long"), as_of=TODAY)


def test_bad_rows_are_set_aside_whole(spark, scratch):
    raw = read_feeds(spark, data_dir("odd"))
    some = F.col("sls_quantity") == 2
    raw["crm_sales_info"] = raw["crm_sales_info"].withColumns(
        {"sls_order_dt": F.when(some, 20230230).otherwise(F.col("sls_order_dt")), "sls_ship_dt": F.when(some, 20231399).otherwise(F.col("sls_ship_dt"))}
    )
    cost = F.when(F.col("prd_id") % 5 == 0, "unknown").otherwise(F.col("prd_cost"))
    raw["crm_prd_info"] = raw["crm_prd_info"].withColumns({"prd_cost": cost, "prd_end_dt": F.lit("never")})
    store = Warehouse(spark, scratch)
    for _ in range(2):
        got = rows_of_spark(erasure.quarantine_refresh(store, raw, as_of=TODAY))
        want = rows_of_spark(
            raw["crm_sales_info"].where(some).selectExpr(
                "'crm_sales_info'", "sls_ord_num",
                "inline(array(('sls_order_dt', 'bad_int_date', '20230230'), ('sls_ship_dt', 'bad_int_date', '20231399')))",
            ).union(
                raw["crm_prd_info"].where("prd_id % 5 = 0").selectExpr(
                    "'crm_prd_info'", "cast(prd_id AS string)", "'prd_cost'", "'bad_number'", "'unknown'"
                )
            )
        )
        assert got == want
        for name in FEEDS:
            whole = store.read("bronze", name).unionByName(store.read("bronze", f"{name}_set_aside").drop(erasure.FAULTS))
            assert rows_of_spark(whole) == rows_of_spark(raw[name])
    assert store.read("gold", "fact_sales").count() > 0


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_backlog_equals_a_row_per_line_and_day(spark, name):
    got = jobs.order_backlog(spark, data_dir(name))
    assert_same_rows(got, duck(data_dir(name)), reports.ORDER_BACKLOG_SQL)
