"""Single-rule profiles against brute-force counts and the warehouse tables."""

from __future__ import annotations

import os
from collections import Counter

import pandas as pd
import pytest

from strata import jobs
from tests.conftest import FEED_TABLES, data_dir


@pytest.fixture(scope="module")
def feeds():
    return data_dir("odd")


def _frame(feeds, name) -> pd.DataFrame:
    return pd.read_parquet(os.path.join(feeds, f"{name}.parquet"))


def test_counts_match_pandas(spark, feeds):
    rows = {r.table_name: r.rows for r in jobs.count_rows(spark, feeds).collect()}
    assert rows == {n: len(_frame(feeds, n)) for n in FEED_TABLES}
    non_null = {(r.table_name, r.column_name): r.non_null for r in jobs.count_non_null(spark, feeds).collect()}
    want = {(n, c): int(_frame(feeds, n)[c].notna().sum()) for n in FEED_TABLES for c in _frame(feeds, n).columns}
    assert non_null == want


def test_code_maps_cover_every_row(spark, feeds):
    for name, table in [("decode_marital_status", "crm_cust_info"), ("decode_product_line", "crm_prd_info"),
                        ("standardize_country", "erp_loc_a101"), ("decode_erp_gender", "erp_cust_az12")]:
        total = sum(r.rows for r in getattr(jobs, name)(spark, feeds).collect())
        assert total == len(_frame(feeds, table)), name


def test_duplicate_profiles_agree_with_the_identity_check(spark, feeds):
    cust = _frame(feeds, "crm_cust_info")
    counts = cust["cst_id"].value_counts()
    repeated_rows = int(counts[counts > 1].sum())
    assert jobs.semi_join_duplicates(spark, feeds).count() == repeated_rows
    # GROUP BY puts all NULL ids in one group, which HAVING keeps when it repeats.
    nulls = int(cust["cst_id"].isna().sum())
    want = {int(k): int(v) for k, v in counts[counts > 1].items()}
    if nulls > 1:
        want[None] = nulls
    assert {r.cst_id: r.rows for r in jobs.group_having(spark, feeds).collect()} == want
    check = jobs.dq_bronze_customer_id(spark, feeds).first().error_count
    assert check == repeated_rows + int(cust["cst_id"].isna().sum())


def test_latest_flag_keeps_one_row_per_id(spark, feeds):
    kept = jobs.dedup_latest(spark, feeds).filter("kept")
    assert kept.count() == jobs.silver_customers(spark, feeds).count()
    assert kept.select("cst_id").distinct().count() == kept.count()


def test_key_lookups_match_the_fact(spark, feeds):
    fact = jobs.fact_sales(spark, feeds)
    by_product = Counter(r.product_key for r in jobs.lookup_product_key(spark, feeds).collect())
    by_customer = Counter(r.customer_key for r in jobs.lookup_customer_key(spark, feeds).collect())
    assert set(by_product) == {r.product_key for r in fact.select("product_key").distinct().collect()}
    assert set(by_customer) == {r.customer_key for r in fact.select("customer_key").distinct().collect()}


def test_repairs_only_list_changed_values(spark, feeds):
    for r in jobs.repair_sales(spark, feeds).collect():
        assert r.sls_sales is None or r.repaired_sales is None or r.repaired_sales != r.sls_sales
    for r in jobs.repair_price(spark, feeds).collect():
        assert r.sls_price is None or r.repaired_price is None or r.repaired_price != r.sls_price
