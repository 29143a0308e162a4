"""Empty feeds: counts are 0, sums are NULL, and every job still runs."""

from __future__ import annotations

import os

import pyarrow.parquet as pq
import pytest

from strata import jobs
from tests.conftest import FEED_TABLES, data_dir


@pytest.fixture(scope="module")
def empty_feeds(tmp_path_factory):
    folder = tmp_path_factory.mktemp("empty-feeds")
    for name in FEED_TABLES:
        table = pq.read_table(os.path.join(data_dir("sf0.001"), f"{name}.parquet")).slice(0, 0)
        pq.write_table(table, os.path.join(folder, f"{name}.parquet"))
    return str(folder)


def test_counts_and_sums_on_empty_feeds(spark, empty_feeds):
    report = {r.check_name: r.count_value for r in jobs.quality_report(spark, empty_feeds).collect()}
    assert len(report) == 27
    assert report["dq_gold_null_keys"] is None
    assert all(v == 0 for k, v in report.items() if k != "dq_gold_null_keys")
    assert jobs.verify_missing_keys(spark, empty_feeds).collect() == [(None, None)]
    assert jobs.verify_join_coverage(spark, empty_feeds).collect() == [(0, 0, 0)]
    assert {r.view_name: r.row_count for r in jobs.verify_row_counts(spark, empty_feeds).collect()} == {
        "dim_customers": 0,
        "dim_products": 0,
        "fact_sales": 0,
    }


@pytest.mark.parametrize(
    "name",
    ["rfm_scores", "product_abc_classes", "product_pair_affinity", "approx_top_products", "kmeans_customer_segments",
     "monthly_sales_forecast", "customer_churn_model", "stream_daily_revenue", "sample_latest_sales"],
)
def test_jobs_return_no_rows(spark, empty_feeds, name):
    assert getattr(jobs, name)(spark, empty_feeds).count() == 0
