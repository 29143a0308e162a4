"""Compare a Spark DataFrame with a DuckDB statement as multisets of rows."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter
from decimal import Decimal

import duckdb

from tests.conftest import FEED_TABLES


def duck(feeds_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for name in FEED_TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{feeds_dir}/{name}.parquet')")
    return con


def duck_loads(feeds_dir: str) -> duckdb.DuckDBPyConnection:
    """The feeds, their dated extracts and the location batches as views."""
    con = duck(feeds_dir)
    for name in [f"{name}_loads" for name in FEED_TABLES] + ["erp_loc_batches"]:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{feeds_dir}/{name}.parquet')")
    return con


def duck_on(feeds_dir: str, day: dt.date) -> duckdb.DuckDBPyConnection:
    """The extracts of one load date under the feeds' own names."""
    con = duckdb.connect()
    for name in FEED_TABLES:
        con.execute(
            f"CREATE VIEW {name} AS SELECT * EXCLUDE (load_date) FROM read_parquet('{feeds_dir}/{name}_loads.parquet')"
            f" WHERE load_date = DATE '{day}'"
        )
    return con


def _norm(v, float_digits: int):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return round(v, float_digits)
    if isinstance(v, Decimal):
        return round(float(v), 4) if abs(v) < 10**14 else str(v.normalize())
    if isinstance(v, dt.datetime):
        return v.date() if v.time() == dt.time() else v
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return v
    return v


def rows_of_spark(df, float_digits: int = 6) -> Counter:
    return Counter(tuple(_norm(v, float_digits) for v in r) for r in df.collect())


def rows_of_duck(con, sql: str, float_digits: int = 6) -> Counter:
    return Counter(tuple(_norm(v, float_digits) for v in r) for r in con.execute(sql).fetchall())


def assert_same_rows(df, con, sql: str, float_digits: int = 6) -> None:
    got = rows_of_spark(df, float_digits)
    want = rows_of_duck(con, sql, float_digits)
    missing = want - got
    extra = got - want
    assert not missing and not extra, (
        f"{sum(missing.values())} rows missing, {sum(extra.values())} extra;"
        f" missing sample {list(missing)[:3]}, extra sample {list(extra)[:3]}"
    )
