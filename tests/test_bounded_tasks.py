"""Work stays spread over tasks however frequent a key is, with the same results."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from strata.operators.joins import flag_candidates, lookup_join
from strata.plans import reports
from strata.plans.reconcile import repeated_rows
from strata.sources.feeds import read_feed, write_csv_feed


def test_frequent_keys_are_spread(spark):
    sales = [(1, f"o{i}") for i in range(400)] + [(None, f"n{i}") for i in range(300)] + [(i, f"p{i}") for i in range(2, 30)]
    rows = spark.createDataFrame(sales, "id int, number string")
    lookup = spark.createDataFrame([(1, "a"), (1, "b"), (2, "c"), (None, "d")], "key int, name string")
    got = lookup_join(rows, lookup, "id", "key", spread_by="number", rows_per_task=50)
    plain = rows.join(lookup, rows["id"] == lookup["key"], "left")
    assert got.columns == plain.columns
    assert sorted(map(repr, got.collect())) == sorted(map(repr, plain.collect()))
    plan = got._jdf.queryExecution().executedPlan().toString()
    assert "ShuffledHashJoin" in plan and "Sort " not in plan and "_piece" in plan


def test_open_orders_do_not_depend_on_the_parts(spark):
    lines = [(f"o{i % 7}", 1 + i % 5, 3 + i % 9, 10 * i) for i in range(60)]
    day = "date_add(DATE'2024-01-01', {})".format
    sales = spark.createDataFrame(lines, "sls_ord_num string, a int, b int, sls_sales int").selectExpr(
        "sls_ord_num", f"{day('a')} sls_order_dt", f"{day('b')} sls_ship_dt", f"{day('4')} sls_due_dt", "sls_sales", "1 sls_quantity"
    )
    whole, cut = (sorted(reports.order_backlog(sales, n).collect()) for n in (1000, 5))
    assert whole == cut and whole
    first = whole[3]
    open_then = [n for n, a, b, _ in lines if a <= 4 < b]
    assert (first.open_lines, first.open_orders) == (len(open_then), len(set(open_then)))


def test_csv_files_hold_a_bounded_number_of_rows(spark, scratch):
    feed = spark.range(35).coalesce(1).select(F.concat(F.lit("CX-"), "id").alias("cid"), F.lit("France").alias("cntry"))
    write_csv_feed(feed, scratch, "erp_loc_a101", rows_per_file=10)
    back = read_feed(spark, scratch, "erp_loc_a101", "csv")
    assert len(back.inputFiles()) == 4 and sorted(back.collect()) == sorted(feed.collect())


def test_rows_of_frequent_keys_are_not_moved(spark):
    sales = [(i % 7 or None, f"o{i}") for i in range(200)] + [(i, f"p{i}") for i in range(7, 40)]
    rows = spark.createDataFrame(sales, "id int, number string")
    lookup = spark.createDataFrame([(1, "a"), (1, "b"), (2, "c"), (9, "e"), (9, "f"), (None, "d")], "key int, name string")
    got = lookup_join(rows, lookup, "id", "key", spread_by="number", rows_per_task=50, keys_in_place=4)
    plain = rows.join(lookup, rows["id"] == lookup["key"], "left")
    assert got.columns == plain.columns
    assert sorted(map(repr, got.collect())) == sorted(map(repr, plain.collect()))
    plan = got._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan and "ShuffledHashJoin" in plan and "_piece" not in plan


def test_no_wanted_value_is_missed(spark):
    rows = spark.range(3000).select(F.when(F.col("id") % 10 > 0, F.col("id")).alias("id"), F.lit("x").alias("other"))
    wanted = spark.range(0, 3000, 7).toDF("w")
    flags = {r.id: r.maybe for r in flag_candidates(rows, "id", wanted, "maybe", bits=1 << 14).collect() if r.id is not None}
    assert len(flags) == 2700 and all(flags[i] for i in flags if i % 7 == 0)
    assert sum(flags.values()) < 600
    few = flag_candidates(rows, "id", wanted.where("w < 0"), "maybe")
    assert few.count() == 3000 and few.where("maybe").count() == 0


def test_only_lines_that_may_repeat_are_grouped(spark):
    lines = [(1, None), (None, 1), (None, 1), (None, None), (None, None), (None, None), (2, 3), (4, 5), (4, 5)]
    rows = spark.createDataFrame(lines + [(i, i) for i in range(10, 500)], "a int, b int")
    got = repeated_rows(rows)
    assert sorted(map(tuple, got.collect()), key=repr) == sorted([(None, 1, 2), (None, None, 3), (4, 5, 2)], key=repr)
    assert "_maybe" in got._jdf.queryExecution().analyzed().toString()
