"""Joins with lookups: small ones by broadcast, large ones with very frequent keys spread."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.operators.parts import in_parts
from strata.session import checkpoint_dir

# Largest lookup, in rows, that is ever broadcast on an explicit hint.
DEFAULT_BROADCAST_ROWS = 100_000


def broadcast_if_small(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Hint a broadcast only after proving the side has at most ``max_rows`` rows.

    The check reads at most ``max_rows + 1`` rows. A larger side is returned
    unhinted, so the planner (and adaptive execution, from real shuffle sizes)
    picks a shuffle join instead.
    """
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df


# A key held by more rows than this is spread over several tasks.
DEFAULT_ROWS_PER_TASK = 1_000_000


def lookup_join(
    rows: DataFrame,
    lookup: DataFrame,
    key: str,
    lookup_key: str,
    spread_by: str,
    rows_per_task: int = DEFAULT_ROWS_PER_TASK,
    counted: DataFrame | None = None,
    keys_in_place: int = 0,
) -> DataFrame:
    """Left join of many ``rows`` with a lookup that may be too large to broadcast.

    Each task holds its share of the lookup and streams the rows past it, unsorted. The
    number of tasks follows the number of rows, so that a share doesn't grow.
    Rows of a very frequent key are dealt over several tasks by ``spread_by``, and the
    lookup's rows of that key go to all of these. At most one key per
    ``rows_per_task`` rows passes through the driver. Keys are counted in ``counted``,
    for ``rows`` that are costly to read twice. Streams are joined as they are.

    With ``keys_in_place``, rows of so many most frequent keys aren't moved: the lookup's
    rows of these keys are broadcast, and only the other rows are shuffled. ``rows`` are
    read twice then.
    """
    match = F.col(key) == F.col(lookup_key)
    if rows.isStreaming:
        return rows.join(lookup, match, "left")
    per_key = (counted or rows).groupBy(key).agg(F.count(F.lit(1)).alias("n"))
    frequent = F.collect_list(F.when(F.col("n") > rows_per_task, F.struct(key, "n")))
    n, often = per_key.agg(F.coalesce(F.sum("n"), F.lit(0)), frequent).first()
    if keys_in_place and n > rows_per_task:
        checkpoint_dir(rows.sparkSession)
        top = per_key.where(F.col(key).isNotNull()).orderBy(F.desc("n"), key).limit(keys_in_place)
        return _join_in_place(rows, lookup, key, lookup_key, n, top.select(F.col(key).alias("_top"), "n").checkpoint(eager=True))
    if not often:
        return in_parts(rows, n, key).join(in_parts(lookup, n, lookup_key).hint("shuffle_hash"), match, "left")
    pieces = math.ceil(max(r["n"] for r in often) / rows_per_task)
    keys = [r[key] for r in often if r[key] is not None]
    spread = F.pmod(F.xxhash64(spread_by), F.lit(pieces)).cast("int")
    dealt = rows.withColumn("_piece", F.when(F.col(key).isNull() | F.col(key).isin(keys), spread).otherwise(0))
    last = F.when(F.col(lookup_key).isin(keys), pieces - 1).otherwise(0)
    copied = lookup.withColumn("_copy", F.explode(F.sequence(F.lit(0), last)))
    dealt, copied = in_parts(dealt, n, key, "_piece"), in_parts(copied, n, lookup_key, "_copy")
    joined = dealt.join(copied.hint("shuffle_hash"), match & (F.col("_piece") == F.col("_copy")), "left")
    return joined.drop("_piece", "_copy")


def _join_in_place(rows: DataFrame, lookup: DataFrame, key: str, lookup_key: str, n: int, top: DataFrame) -> DataFrame:
    """Left join of ``n`` rows that shuffles only those whose key is not in ``top`` (_top, n)."""
    # Repeated lookup keys may make this much longer than the keys.
    found = top.drop("n").join(lookup, F.col("_top") == F.col(lookup_key), "left").checkpoint(eager=True)
    match = F.col(key) == F.col("_top")
    here = rows.join(broadcast_if_small(found, 2 * DEFAULT_BROADCAST_ROWS), match, "left")
    here = here.where(F.col("_top").isNotNull() | F.col(key).isNull()).drop("_top")
    rest = rows.where(F.col(key).isNotNull()).join(F.broadcast(top.select("_top")), match, "left_anti")
    others = n - (top.agg(F.sum("n")).first()[0] or 0)
    moved = in_parts(rest, others, key).join(
        in_parts(lookup, others, lookup_key).hint("shuffle_hash"), F.col(key) == F.col(lookup_key), "left"
    )
    return here.union(moved)


# Bits of the digest that is broadcast in place of a long list of values: 8 MB.
DIGEST_BITS = 1 << 26


def flag_candidates(rows: DataFrame, value: str | Column, wanted: DataFrame, name: str, bits: int = DIGEST_BITS) -> DataFrame:
    """Add ``name``: false only where ``value`` is surely not in the one column of ``wanted``, of the same type.

    Rows aren't moved, however many values are wanted. An exact join of the flagged rows has to follow.
    """

    def place(v: str | Column) -> Column:
        return F.pmod(F.xxhash64(v), F.lit(bits))

    def bit(p: Column) -> Column:
        return F.call_function("shiftleft", F.lit(1).cast("long"), F.pmod(p, F.lit(64)).cast("int"))

    places = wanted.select(place(wanted.columns[0]).alias("_place"))
    words = places.groupBy(F.shiftright("_place", 6).alias("_word")).agg(F.bit_or(bit(F.col("_place"))).alias("_bits"))
    marked = rows.join(F.broadcast(words), F.shiftright(place(value), 6) == F.col("_word"), "left")
    hit = F.col("_bits").bitwiseAND(bit(place(value))) != 0
    return marked.select(*rows.columns, F.coalesce(hit, F.lit(False)).alias(name))
