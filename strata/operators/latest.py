"""Keep the latest row per key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, key: str, order: Sequence[Column]) -> DataFrame:
    """One row per non-NULL ``key``: the first row under ``order``.

    Written as ``row_number() = 1`` so Spark plans a group limit on both sides
    of the shuffle: each map task forwards at most one row per key, which keeps
    a hot key from flooding a single reducer.
    """
    w = Window.partitionBy(key).orderBy(*order)
    return (
        df.filter(F.col(key).isNotNull())
        .withColumn("_rank", F.row_number().over(w))
        .filter(F.col("_rank") == 1)
        .drop("_rank")
    )
