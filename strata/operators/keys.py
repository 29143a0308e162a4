"""Dense surrogate keys 1..n in a global order, computed in parallel.

``row_number()`` over an unpartitioned window moves every row into a single
task. Instead, rows are split into contiguous ranges of the order ("buckets")
whose boundaries come from a bounded sample; each bucket is numbered on its
own, and a bucket's offset is the number of rows in the buckets before it.
The bucket of a row is a pure function of its values, so every pass over the
input agrees on it, and no lineage needs to be cut.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.session import checkpoint_dir

DEFAULT_ROWS_PER_BUCKET = 2_000_000
DEFAULT_SAMPLES_PER_BUCKET = 24
MAX_BUCKETS = 20_000


def _sort_key(order: Sequence[str]) -> Column:
    """A struct whose natural order is ``order`` ascending with NULLs last."""
    fields = []
    for i, name in enumerate(order):
        fields.append(F.col(name).isNull().alias(f"n{i}"))
        fields.append(F.col(name).alias(f"v{i}"))
    return F.struct(*fields)


def _literal(value, dtype: T.DataType) -> Column:
    if isinstance(dtype, T.StructType):
        return F.struct(*[_literal(value[f.name], f.dataType).alias(f.name) for f in dtype.fields])
    return F.lit(value).cast(dtype)


def bucket_of(key: Column, boundaries: list, key_type: T.DataType) -> Column:
    """Number of boundaries strictly below ``key`` (binary search, O(log m))."""
    if not boundaries:
        return F.lit(0)
    arr = F.array(*[_literal(b, key_type) for b in boundaries])
    m = len(boundaries)
    steps = max(1, math.ceil(math.log2(m + 1)) + 1)

    def step(acc: Column, _: Column) -> Column:
        lo, hi = acc["lo"], acc["hi"]
        mid = F.floor((lo + hi) / 2).cast("int")
        active = lo < hi
        below = F.element_at(arr, mid + 1) < key
        return F.struct(
            F.when(active & below, mid + 1).otherwise(lo).alias("lo"),
            F.when(active & ~below, mid).otherwise(hi).alias("hi"),
        )

    start = F.struct(F.lit(0).alias("lo"), F.lit(m).alias("hi"))
    return F.aggregate(F.sequence(F.lit(1), F.lit(steps)), start, step, lambda acc: acc["lo"])


def rows_per_range(n: int, rows_per_bucket: int) -> int:
    """How many contiguous ranges to cut ``n`` rows into."""
    return min(MAX_BUCKETS, max(1, math.ceil(n / max(1, rows_per_bucket))))


def range_bucket(
    df: DataFrame,
    order: Sequence[str],
    buckets: int,
    n: int,
    samples_per_bucket: int = DEFAULT_SAMPLES_PER_BUCKET,
    seed: int = 7,
) -> Column:
    """A column 0..buckets-1 that cuts ``df`` into contiguous ranges of
    ``order`` (ascending, NULLs last), from boundaries picked in a bounded
    sample. Rows equal in every order column share a range."""
    key = _sort_key(order)
    if buckets <= 1 or n == 0:
        return F.lit(0)
    key_type = df.select(key.alias("k")).schema["k"].dataType
    fraction = min(1.0, buckets * samples_per_bucket / n)
    sample = [r["k"] for r in df.select(key.alias("k")).sample(False, fraction, seed).orderBy("k").collect()]
    boundaries: list = []
    if sample:
        for b in (sample[(i * len(sample)) // buckets] for i in range(1, buckets)):
            if not boundaries or b != boundaries[-1]:
                boundaries.append(b)
    return bucket_of(key, boundaries, key_type)


def number_rows(
    df: DataFrame,
    order: Sequence[str],
    name: str,
    rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET,
    samples_per_bucket: int = DEFAULT_SAMPLES_PER_BUCKET,
    seed: int = 7,
    running_sum: str | None = None,
    running_name: str = "running_total",
    n: int | None = None,
    materialize: bool = True,
) -> DataFrame:
    """Prepend ``name``: 1..n with no gaps or repeats, by ``order`` ascending,
    NULLs last. Rows equal in every order column may take either number.

    With ``running_sum``, also append ``running_name``: the inclusive running
    total of that column in the same order (NULLs count as 0).

    Cost: one count (skipped when ``n`` is given), one bounded sample
    collected to the driver (about ``samples_per_bucket`` rows per bucket),
    one shuffle on the bucket, and a broadcast of one offset per bucket (at
    most ``MAX_BUCKETS`` rows). With ``materialize``, the input is
    checkpointed once (before the count when ``n`` is unknown, otherwise only
    when several ranges are needed), so no step recomputes it.
    """
    if n is None:
        if materialize:
            # Evaluate the input once: the count, the sample, the range
            # counts and the numbering all read the written rows.
            checkpoint_dir(df.sparkSession)
            df = df.checkpoint(eager=True)
            materialize = False
        n = df.count()
    buckets = rows_per_range(n, rows_per_bucket)
    within = Window.partitionBy("_bucket").orderBy(*[F.col(c).asc_nulls_last() for c in order])
    if buckets == 1:
        # Small input: one numbered range, no offsets to add.
        numbered = df.withColumn("_bucket", F.lit(0)).withColumn(name, F.row_number().over(within).cast("bigint"))
        out = [name, *df.columns]
        if running_sum:
            inclusive = within.rowsBetween(Window.unboundedPreceding, Window.currentRow)
            numbered = numbered.withColumn(
                running_name, F.sum(F.coalesce(F.col(running_sum), F.lit(0))).over(inclusive)
            )
            out.append(running_name)
        return numbered.select(*out)
    if materialize:
        checkpoint_dir(df.sparkSession)
        df = df.checkpoint(eager=True)
    bucketed = df.withColumn("_bucket", range_bucket(df, order, buckets, n, samples_per_bucket, seed))
    per_bucket = [F.count(F.lit(1)).alias("_rows")]
    if running_sum:
        per_bucket.append(F.sum(F.coalesce(F.col(running_sum), F.lit(0))).alias("_sum"))
    counts = bucketed.groupBy("_bucket").agg(*per_bucket)
    before = Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offset_cols = [F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_offset")]
    if running_sum:
        offset_cols.append(F.sum("_sum").over(before).alias("_sum_offset"))
    # At most MAX_BUCKETS rows: a single-task window and a bounded broadcast.
    offsets = counts.select("_bucket", *offset_cols)
    numbered = bucketed.join(F.broadcast(offsets), "_bucket").withColumn(
        name, (F.col("_offset") + F.row_number().over(within)).cast("bigint")
    )
    out = [name, *df.columns]
    if running_sum:
        inclusive = within.rowsBetween(Window.unboundedPreceding, Window.currentRow)
        numbered = numbered.withColumn(
            running_name,
            F.coalesce(F.col("_sum_offset"), F.lit(0)) + F.sum(F.coalesce(F.col(running_sum), F.lit(0))).over(inclusive),
        )
        out.append(running_name)
    return numbered.select(*out)


KEYS_PER_BLOCK = 1_000_000
# Most runs of consecutive keys that are ever broadcast.
MAX_RUNS = 100_000


def key_runs(dim: DataFrame, key: str) -> DataFrame:
    """(_block, _first, _last) of each run of consecutive whole numbers in ``key``, cut at blocks of keys.

    Surrogate keys have no gaps, so that a run stands for a whole block of them.
    """
    keys = dim.select(F.col(key).alias("_key")).where("_key IS NOT NULL").distinct()
    blocks = keys.withColumn("_block", F.floor(F.col("_key") / KEYS_PER_BLOCK))
    place = F.row_number().over(Window.partitionBy("_block").orderBy("_key"))
    runs = blocks.withColumn("_run", F.col("_key") - place).groupBy("_block", "_run")
    return runs.agg(F.min("_key").alias("_first"), F.max("_key").alias("_last")).drop("_run")


def flag_missing(rows: DataFrame, key: str, dim: DataFrame, name: str, max_runs: int = MAX_RUNS) -> DataFrame:
    """Add ``name``: whether no row of ``dim`` has the row's ``key``. Rows are neither moved nor multiplied.

    Only keys with very many gaps need a shuffle of the rows.
    """
    runs = key_runs(dim, key)
    if runs.limit(max_runs + 1).count() > max_runs:
        found = dim.select(F.col(key).alias("_first")).distinct()
        match = F.col(key) == F.col("_first")
    else:
        found = F.broadcast(runs)
        match = (F.floor(F.col(key) / KEYS_PER_BLOCK) == F.col("_block")) & F.col(key).between(F.col("_first"), F.col("_last"))
    return rows.join(found, match, "left").select(*rows.columns, F.col("_first").isNull().alias(name))
