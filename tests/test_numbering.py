"""Dense distributed numbering equals a plain global row_number."""

from __future__ import annotations

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F

from strata.operators.history import derive_end_dates
from strata.operators.keys import number_rows

ROW = st.tuples(
    st.one_of(st.none(), st.integers(-5, 5)),
    st.one_of(st.none(), st.sampled_from(["a", "b", "B", "é", ""])),
)


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=st.lists(ROW, min_size=0, max_size=60), per_bucket=st.integers(1, 20))
def test_matches_global_row_number(spark, rows, per_bucket):
    df = spark.createDataFrame(rows, "a int, b string").repartition(3)
    got = number_rows(df, ["a", "b"], "k", rows_per_bucket=per_bucket, running_sum="a", running_name="cum")
    w = Window.orderBy(F.col("a").asc_nulls_last(), F.col("b").asc_nulls_last())
    want = df.select(
        F.row_number().over(w).cast("bigint").alias("k"),
        "a",
        "b",
        F.sum(F.coalesce("a", F.lit(0))).over(w.rowsBetween(Window.unboundedPreceding, 0)).alias("cum"),
    )
    assert sorted(got.collect()) == sorted(want.collect())
    keys = [r.k for r in got.collect()]
    assert sorted(keys) == list(range(1, len(rows) + 1))


VERSION = st.tuples(
    st.sampled_from(["HOT", "HOT", "HOT", "a", "b"]),
    st.one_of(st.none(), st.dates(min_value=dt.date(2020, 1, 1), max_value=dt.date(2020, 1, 20))),
    st.integers(0, 5),
)


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=st.lists(VERSION, min_size=0, max_size=60), per_bucket=st.integers(1, 15))
def test_split_validity_ranges_match_one_window(spark, rows, per_bucket):
    df = spark.createDataFrame(rows, "k string, s date, i int").repartition(3)
    got = derive_end_dates(df, "k", "s", ["s", "i"], end="e", rows_per_bucket=per_bucket)
    w = Window.partitionBy("k").orderBy(F.col("s").asc_nulls_last(), F.col("i").asc_nulls_last())
    want = df.withColumn("e", F.date_sub(F.lead("s").over(w), 1))
    assert sorted(got.collect(), key=str) == sorted(want.collect(), key=str)
