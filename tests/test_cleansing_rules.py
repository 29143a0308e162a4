"""Hand-made edge cases for the cleansing rules, the latest-row choice and
product validity ranges."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from strata.functions import cleanse as C
from strata.functions.dates import parse_int_date
from strata.plans import silver

D = dt.date


def _eval(spark, rows, schema, expr):
    return [r[0] for r in spark.createDataFrame(rows, schema).select(expr).collect()]


SALES_REPAIR = [
    # sales, quantity, price -> sales, price
    (60, 2, 30, 60, 30),
    (None, 2, 30, 60, 30),
    (0, 2, 30, 60, 30),
    (-60, 2, 30, 60, 30),
    (50, 2, 30, 60, 30),
    (60, 2, None, 60, 30),
    (7, 2, None, 7, 3),
    (-7, 2, None, None, -3),
    (60, 2, -30, 60, 30),
    (50, 2, -30, 60, 25),
    (60, 2, 0, 0, 30),
    (None, 2, -30, 60, None),
    (None, 2, None, None, None),
    (60, 0, None, 60, None),
    (60, 0, 30, 0, 30),
    (60, None, 30, 60, 30),
]


def test_sales_and_price_repair_read_raw_values(spark):
    rows = [(s, q, p) for s, q, p, _, _ in SALES_REPAIR]
    df = spark.createDataFrame(rows, "s int, q int, p int").select(
        C.repair_sales("s", "q", "p").alias("s"), C.repair_price("s", "q", "p").alias("p")
    )
    got = [(r.s, r.p) for r in df.collect()]
    want = [
        (None if s is None else Decimal(s), None if p is None else Decimal(p)) for _, _, _, s, p in SALES_REPAIR
    ]
    assert got == want


def test_repair_is_exact_beyond_32_bits(spark):
    df = spark.createDataFrame([(1, 100_000, 2_000_000)], "s int, q int, p int")
    assert df.select(C.repair_sales("s", "q", "p")).first()[0] == Decimal(200_000_000_000)


@pytest.mark.parametrize(
    "rule,cases",
    [
        (C.decode_marital_status, [(" s ", "Single"), ("M", "Married"), ("Single", "N/A"), (None, "N/A")]),
        (C.decode_crm_gender, [("f ", "Female"), ("M", "Male"), ("Female", "N/A"), ("", "N/A"), (None, "N/A")]),
        (C.decode_erp_gender, [(" female", "Female"), ("m", "Male"), ("?", "N/A"), (None, "N/A")]),
        (C.decode_product_line, [("S ", "Other Sales"), ("t", "Touring"), ("X", "N/A"), (None, "N/A")]),
        (
            C.standardize_country,
            [("de", "Germany"), ("usa ", "United States"), (" ", "N/A"), (None, "N/A"), (" Canada", " Canada"),
             ("france", "france")],
        ),
        (C.strip_key_prefix, [("NASCU1", "CU1"), ("NASNAS1", "NAS1"), ("nasCU1", "nasCU1")]),
        (C.strip_key_separators, [("CU-0-1", "CU01")]),
        (C.category_id, [("AA-BB-X-1", "AA_BB"), ("AA-B", "AA_B")]),
        (C.short_product_key, [("AA-BB-X-1", "X-1"), ("AA-B", "")]),
    ],
)
def test_code_maps_and_key_repairs(spark, rule, cases):
    got = _eval(spark, [(i,) for i, _ in cases], "x string", rule("x"))
    assert got == [o for _, o in cases]


def test_resolve_gender(spark):
    rows = [("Male", "Female"), ("N/A", "Female"), ("N/A", None)]
    got = _eval(spark, rows, "crm string, erp string", C.resolve_gender("crm", "erp"))
    assert got == ["Male", "Female", "N/A"]


def test_cost_default_and_strictness(spark):
    got = _eval(spark, [(None,), ("12.5",), ("-5",)], "c string", C.default_cost("c"))
    assert got == [Decimal("0"), Decimal("12.5"), Decimal("-5")]
    with pytest.raises(Exception):
        spark.createDataFrame([("abc",)], "c string").select(C.default_cost("c")).collect()
    lenient = _eval(spark, [("abc",)], "c string", C.default_cost("c", strict=False))
    assert lenient == [Decimal("0")]


def test_integer_dates(spark):
    got = _eval(spark, [(20240229,), (0,), (1234,), (None,), (20600101,), (-1234567,)], "d int", parse_int_date("d", False))
    assert got == [D(2024, 2, 29), None, None, None, D(2060, 1, 1), None]
    with pytest.raises(Exception):
        spark.createDataFrame([(20230231,)], "d int").select(parse_int_date("d")).collect()


def test_future_birth_dates_are_cleared(spark):
    as_of = D(2025, 1, 1)
    got = _eval(spark, [(D(2025, 1, 1),), (D(1890, 1, 1),), (D(2025, 1, 2),)], "d date", C.null_future_date("d", as_of))
    assert got == [D(2025, 1, 1), D(1890, 1, 1), None]


def test_latest_customer_row(spark):
    # Made-up customer rows.
    rows = [
        (1, "2024-01-01", "a"),
        (1, "2024-03-01", "b"),
        (2, "2024-05-01", "c"),
        (2, None, "d"),
        (3, "2024-02-01", "e"),
        (None, "2024-02-01", "f"),
    ]
    raw = spark.createDataFrame(
        [(i, f"CX{i}", n, "x", "S", "F", d) for i, d, n in rows],
        "cst_id bigint, cst_key string, cst_firstname string, cst_lastname string, cst_marital_status string,"
        " cst_gndr string, cst_create_date string",
    )
    kept = {r.cst_id: r.cst_firstname for r in silver.silver_customers(raw).collect()}
    assert kept == {1: "b", 2: "d", 3: "e"}


def test_product_history(spark):
    rows = [
        (1, "AA-BB-X-1", "15-06-2020"),
        (2, "AA-BB-X-1", "01-03-2021"),
        (3, "CC-DD-X-1", "01-01-2022"),
        (4, "AA-BB-Y-2", "01-01-2020"),
        (5, "AA-BB-Y-2", "01-01-2020"),
    ]
    raw = spark.createDataFrame(
        [(i, k, f"name{i}", "10", "M", s, None) for i, k, s in rows],
        "prd_id bigint, prd_key string, prd_nm string, prd_cost string, prd_line string,"
        " prd_start_dt string, prd_end_dt string",
    )
    ends = {r.prd_id: r.prd_end_dt for r in silver.silver_products(raw).collect()}
    assert ends == {1: D(2021, 2, 28), 2: None, 3: None, 4: D(2019, 12, 31), 5: None}


def test_migration_is_idempotent(spark):
    raw = spark.createDataFrame(
        [("SO1", "P", 1, 20240101, 0, -1, 5, 1, 5)],
        "sls_ord_num string, sls_prd_key string, sls_cust_id bigint, sls_order_dt int, sls_ship_dt int,"
        " sls_due_dt int, sls_sales int, sls_quantity int, sls_price int",
    )
    once = silver.migrate_sales_dates(raw)
    twice = silver.migrate_sales_dates(once)
    assert once.schema == twice.schema
    assert once.collect() == twice.collect() == [("SO1", "P", 1, D(2024, 1, 1), None, None, 5, 1, 5)]
    assert not silver.needs_date_migration(once)
