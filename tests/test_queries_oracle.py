"""Each warehouse job against its reference SQL, on clean and odd tables."""

from __future__ import annotations

import pytest

from strata import jobs
from strata.plans import baskets, gold, profiles, quality, refresh, reports, silver, verify
from strata.streaming import sales as streams
from tests.conftest import data_dir
from tests.oracle import assert_same_rows, duck

CASES = {
    "validate_feeds": refresh.VALIDATE_FEEDS_SQL,
    "migrate_sales_dates": silver.MIGRATE_SALES_DATES_SQL,
    "bronze_load": refresh.BRONZE_LOAD_SQL,
    "warehouse_refresh": refresh.WAREHOUSE_REFRESH_SQL,
    "quality_report": quality.QUALITY_REPORT_SQL,
    "repeated_key_rows": quality.REPEATED_KEY_ROWS_SQL,
    "orphan_fact_rows": quality.ORPHAN_FACT_ROWS_SQL,
    "verify_row_counts": verify.VERIFY_ROW_COUNTS_SQL,
    "verify_join_coverage": verify.VERIFY_JOIN_COVERAGE_SQL,
    "verify_missing_keys": verify.VERIFY_MISSING_KEYS_SQL,
    "sample_customers": verify.SAMPLE_CUSTOMERS_SQL,
    "sample_products": verify.SAMPLE_PRODUCTS_SQL,
    "sample_latest_sales": verify.SAMPLE_LATEST_SALES_SQL,
    "sales_by_month": reports.SALES_BY_MONTH_SQL,
    "sales_by_category": reports.SALES_BY_CATEGORY_SQL,
    "sales_by_country": reports.SALES_BY_COUNTRY_SQL,
    "sales_by_customer_profile": reports.SALES_BY_CUSTOMER_PROFILE_SQL,
    "customer_lifetime_value": reports.CUSTOMER_LIFETIME_VALUE_SQL,
    "top_customers": reports.TOP_CUSTOMERS_SQL,
    "top_products_per_category": reports.TOP_PRODUCTS_PER_CATEGORY_SQL,
    "order_totals": reports.ORDER_TOTALS_SQL,
    "shipping_lead_times": reports.SHIPPING_LEAD_TIMES_SQL,
    "customer_age_bands": reports.CUSTOMER_AGE_BANDS_SQL,
    "rfm_scores": reports.RFM_SCORES_SQL,
    "cohort_retention": reports.COHORT_RETENTION_SQL,
    "category_growth_by_year": reports.CATEGORY_GROWTH_BY_YEAR_SQL,
    "running_monthly_revenue": reports.RUNNING_MONTHLY_REVENUE_SQL,
    "fact_sales_as_of": reports.FACT_SALES_AS_OF_SQL,
    "category_margin": reports.CATEGORY_MARGIN_SQL,
    "product_abc_classes": reports.PRODUCT_ABC_CLASSES_SQL,
    "customers_without_sales": reports.CUSTOMERS_WITHOUT_SALES_SQL,
    "product_pair_affinity": baskets.PRODUCT_PAIR_AFFINITY_SQL,
    "stream_silver_sales": silver.SILVER_SALES_SQL,
    "stream_fact_sales": gold.FACT_SALES_SQL,
    "stream_daily_revenue": streams.STREAM_DAILY_REVENUE_SQL,
    **quality.CHECK_SQL,
    **{("parse_int_dates" if k == "parse_int_date" else k): v for k, v in profiles.PROFILE_SQL.items()},
    "join_orphan_rows": quality.ORPHAN_FACT_ROWS_SQL,
    "conditional_sum": verify.VERIFY_MISSING_KEYS_SQL,
}


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def feeds(request):
    path = data_dir(request.param)
    return path, duck(path)


@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_reference_sql(spark, feeds, name):
    path, con = feeds
    df = getattr(jobs, name)(spark, path)
    assert_same_rows(df, con, CASES[name])
