"""Validity ranges of versioned rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from strata.operators.keys import DEFAULT_ROWS_PER_BUCKET, range_bucket, rows_per_range
from strata.session import checkpoint_dir


def derive_end_dates(
    df: DataFrame,
    key: str,
    start: str,
    order: Sequence[str],
    end: str = "_end",
    rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET,
) -> DataFrame:
    """Add ``end``: the next version's start minus one day, NULL for the last.

    NULL keys count as one key. Versions of one ``key`` are ordered by the columns ``order`` (the start
    date first), ascending with NULLs last.

    Small inputs use one window over ``key``. Larger ones are cut into
    contiguous ranges of (key, order), so a key with very many versions is
    spread over several tasks: each range computes the next start locally,
    and the last row of a key within a range takes the first start of the
    same key in the next range that holds it. That hand-over table has one
    row per (range, key), so a hot key adds only one row per range.
    """
    n = df.count()
    buckets = rows_per_range(n, rows_per_bucket)
    sort_cols = [F.col(c).asc_nulls_last() for c in order]
    if buckets == 1:
        w = Window.partitionBy(key).orderBy(*sort_cols)
        return df.withColumn(end, F.date_sub(F.lead(F.col(start)).over(w), 1))
    checkpoint_dir(df.sparkSession)
    df = df.checkpoint(eager=True)
    ranged = df.withColumn("_range", range_bucket(df, [key, *order], buckets, n))
    w = Window.partitionBy("_range", key).orderBy(*sort_cols)
    local = ranged.withColumn("_next", F.lead(F.col(start)).over(w)).withColumn(
        "_pos", F.row_number().over(w)
    ).withColumn("_last", F.lead(F.lit(1)).over(w).isNull())
    heads = local.filter(F.col("_pos") == 1).select("_range", F.col(key).alias("_key"), F.col(start).alias("_head"))
    following = heads.withColumn(
        "_following", F.lead("_head").over(Window.partitionBy("_key").orderBy("_range"))
    ).select("_range", "_key", "_following")
    joined = local.join(
        following, (local["_range"] == following["_range"]) & local[key].eqNullSafe(following["_key"]), "left"
    )
    nxt = F.when(F.col("_last"), F.col("_following")).otherwise(F.col("_next"))
    return joined.select(*[local[c] for c in df.columns], F.date_sub(nxt, 1).alias(end))
