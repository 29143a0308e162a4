"""Silver and Gold against their reference SQL, on clean and odd tables."""

from __future__ import annotations

import datetime as dt

import pytest

from strata.plans import gold, silver
from strata.plans.star import Star
from strata.sources.feeds import read_feeds
from tests.oracle import assert_same_rows, duck

AS_OF = dt.date(2025, 1, 1)

CASES = [
    ("customers", silver.SILVER_CUSTOMERS_SQL),
    ("products", silver.SILVER_PRODUCTS_SQL),
    ("sales", silver.SILVER_SALES_SQL),
    ("demographics", silver.SILVER_DEMOGRAPHICS_SQL),
    ("locations", silver.SILVER_LOCATIONS_SQL),
    ("categories", silver.SILVER_CATEGORIES_SQL),
    ("dim_customers", gold.DIM_CUSTOMERS_SQL),
    ("dim_products", gold.DIM_PRODUCTS_SQL),
    ("fact_sales", gold.FACT_SALES_SQL),
]


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def star_and_duck(request, spark):
    from tests.conftest import data_dir

    feeds = data_dir(request.param)
    # A small bucket size makes the numbering run over many buckets.
    star = Star(read_feeds(spark, feeds), as_of=AS_OF, rows_per_bucket=50)
    return star, duck(feeds)


@pytest.mark.parametrize("attr,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(star_and_duck, attr, sql):
    star, con = star_and_duck
    assert_same_rows(getattr(star, attr), con, sql)
