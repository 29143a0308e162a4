"""Dealing rows out for grouping, so that no task holds more of them as tables grow."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame

from strata.operators.keys import rows_per_range

# Partitions sized in bytes hold more rows the better these compress.
DEFAULT_ROWS_PER_PART = 500_000


def in_parts(rows: DataFrame, n: int, *keys: str | Column, rows_per_part: int = DEFAULT_ROWS_PER_PART) -> DataFrame:
    """``rows``, ``n`` in number, with equal keys together in partitions of about ``rows_per_part`` at most.

    Grouping by these keys, alone or with others, needs no further shuffle. So few rows
    that one task per core suffices are left for Spark to deal out.
    """
    if n <= rows_per_part * rows.sparkSession.sparkContext.defaultParallelism:
        return rows
    return rows.repartition(rows_per_range(n, rows_per_part), *keys)
