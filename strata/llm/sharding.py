"""Cut a corpus into shards of nearly equal bytes, by sampled splitters.

Documents are ordered by a key, such as a hash of their text or their place in
training, and where keys are equal by a hash of the whole row. Splitters from
size-weighted samples cut that order into ranges, and overfull ranges into smaller
ones. As they cut by key and hash, a key with very many rows gets ranges of its
own, and the rows around it keep their order. Then every document's place in the
whole order is known from the sums of the ranges before its own, and the place
decides its shard.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.llm.ranges import range_numbers
from strata.operators.components import saved

SHARDS = 16
RANGE_BYTES = 256 << 20
MAX_RANGES = 1 << 20


def shard(
    documents: DataFrame,
    size: Column,
    key: Column,
    shards: int = SHARDS,
    into: str = "place",
    range_bytes: int = RANGE_BYTES,
) -> DataFrame:
    """Add each document's shard and slot, as a struct column ``into``.

    ``size`` is what the shards share equally (at least 1 per row). Shards and
    slots follow the order of ``key``, nulls first, so equal keys stay together
    unless a shard's edge cuts them. The struct holds ``size``, ``shard`` (0 to
    shards - 1) and ``slot`` (0, 1, ... within the shard, without gaps). A shard
    misses an equal part of the sum by the size of one document at most. A column
    named ``into`` is replaced.

    The ranges hold a quarter of ``range_bytes`` on average, and hardly ever more
    than all of it, apart from larger documents and rows equal in every column.
    Where that would take more than ``MAX_RANGES`` ranges, they hold more, so that
    their sums, one row each, can always be broadcast. Texts are read twice: for
    keys and sizes, which are saved, and to place the documents.
    """
    columns = [F.col(f"`{c}`") for c in documents.columns if c != into]
    at = F.struct(key.alias("key"), F.xxhash64(*columns).alias("tie"))
    rows = documents.select(F.struct(*columns).alias("row"), size.cast("long").alias("size"), at.alias("at"))
    keys = saved(rows.select("at", "size"))
    total = keys.agg(F.sum("size")).first()[0] or 0
    share = max(1, range_bytes // 4, total // MAX_RANGES)
    least = max(4 * shards, int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    ranged = range_numbers(keys, total, share, 4 * share, least)

    # One row per range.
    before = Window.partitionBy(F.lit(0)).orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    sums = ranged(keys).groupBy("range").agg(F.sum("size").alias("sum"), F.count("*").alias("rows"))
    starts = sums.select(
        "range",
        F.coalesce(F.sum("sum").over(before), F.lit(0)).alias("size_before"),
        F.coalesce(F.sum("rows").over(before), F.lit(0)).alias("rows_before"),
    )
    within = Window.partitionBy("range").orderBy("at", "size")
    upto = F.sum("size").over(within.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    placed = (
        ranged(rows)
        .withColumn("upto", upto)
        .withColumn("number", F.row_number().over(within))
        .join(F.broadcast(starts), "range")
        .withColumn("number", F.col("rows_before") + F.col("number") - 1)
    )
    middle = F.col("size_before") + F.col("upto") - F.col("size") / 2
    placed = placed.withColumn("shard", F.least(F.lit(shards - 1), F.floor(middle * shards / max(1, total))).cast("int"))
    firsts = placed.groupBy("shard").agg(F.min("number").alias("first"))  # one row per shard
    return placed.join(F.broadcast(firsts), "shard").select(
        "row.*", F.struct("size", "shard", (F.col("number") - F.col("first")).alias("slot")).alias(into)
    )


def stored_bytes(text: Column) -> Column:
    """UTF-8 bytes of a text and one for its end; null counts as no text."""
    return F.coalesce(F.octet_length(text), F.lit(0)) + 1


def text_key(text: Column) -> Column:
    return F.xxhash64(F.coalesce(text, F.lit("")))
