"""The star over a few made-up feed rows, against rows worked out by hand."""

from __future__ import annotations

from datetime import date
from decimal import Decimal

import pytest

from strata import jobs
from strata.plans.star import Star
from strata.sources.feeds import FEEDS
from tests.conftest import data_dir

# Made-up rows: a customer delivered twice, one without id, a product with two
# versions and one without category, and sales with gaps.
ROWS = {
    "crm_cust_info": [
        (2, "C2", " Ann ", "Lee", "S", "F", "2020-01-05"),
        (2, "C2", "Anna", "Lee ", "M", "F", "2021-01-05"),
        (1, "C1", "Bo", "Ray", "X", None, "2019-03-01"),
        (None, "C3", "Cy", "Fox", "S", "M", "2019-03-01"),
    ],
    "crm_prd_info": [
        (10, "KI-BL-AA-1", "Mixer, first", "5", "M", "01-01-2019", None),
        (11, "KI-BL-AA-1", "Mixer", "7", "m ", "01-06-2020", "01-01-2001"),
        (12, "XX-YY-BB-2", " Rope ", None, "Q", "15-03-2020", ""),
    ],
    "crm_sales_info": [
        ("S1", "AA-1", 2, 20210102, 20210104, 20210110, 14, 2, 7),
        ("S2", "BB-2", 9, 0, 20210104, 20210110, None, 3, -5),
        ("S3", "none", 1, 20210102, None, 123, 10, 2, None),
    ],
    "erp_cust_az12": [("NASC1", "1980-02-03", "M"), ("C2", "2999-01-01", "M")],
    "erp_loc_a101": [("C-1", "DE"), ("C-2", "usa")],
    "erp_px_cat_g1v2": [("KI_BL", "Kitchen", "Blenders ", "No")],
}

DIM_CUSTOMERS = [
    (1, 1, "C1", "Bo", "Ray", "N/A", "Male", date(2019, 3, 1), date(1980, 2, 3), "Germany"),
    (2, 2, "C2", "Anna", "Lee", "Married", "Female", date(2021, 1, 5), None, "United States"),
]
DIM_PRODUCTS = [
    (1, 12, "BB-2", "Rope", "XX_YY", "UNKNOWN", "UNKNOWN", "UNKNOWN", Decimal(0), "N/A", date(2020, 3, 15)),
    (2, 11, "AA-1", "Mixer", "KI_BL", "KITCHEN", "BLENDERS", "NO", Decimal(7), "Mountain", date(2020, 6, 1)),
]
SHIPPED, DUE = date(2021, 1, 4), date(2021, 1, 10)
FACT_SALES = [
    ("S1", 2, 2, date(2021, 1, 2), SHIPPED, DUE, Decimal(14), 2, Decimal(7)),
    ("S2", 1, None, None, SHIPPED, DUE, Decimal(15), 3, None),
    ("S3", None, 1, date(2021, 1, 2), None, None, Decimal(10), 2, Decimal(5)),
]


@pytest.fixture(scope="module")
def star(spark):
    feeds = {name: spark.createDataFrame(rows, FEEDS[name].schema) for name, rows in ROWS.items()}
    return Star(feeds, as_of=date(2025, 1, 1))


def test_dimensions_and_fact(star):
    assert [tuple(r) for r in star.dim_customers.orderBy("customer_key").collect()] == DIM_CUSTOMERS
    assert [tuple(r) for r in star.dim_products.orderBy("product_key").collect()] == DIM_PRODUCTS
    assert [tuple(r) for r in star.fact_sales.orderBy("order_number").collect()] == FACT_SALES


def test_sales_carry_attributes_of_both_dimensions(star):
    got = star.sales_with("country", "category").orderBy("order_number").collect()
    more = [("United States", "KITCHEN"), (None, "UNKNOWN"), ("Germany", None)]
    assert [tuple(r) for r in got] == [(*row, *extra) for row, extra in zip(FACT_SALES, more, strict=True)]


@pytest.mark.parametrize("job", ["silver_locations", "dim_products"])
def test_a_second_load_replaces_the_first(spark, job):
    def rows(folder):
        return sorted(map(repr, getattr(jobs, job)(spark, data_dir(folder)).collect()))

    first = rows("sf0.001")
    assert rows("odd") != first
    assert rows("sf0.001") == first
