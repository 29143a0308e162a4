"""Mix sources to target weights along a curriculum.

Each source has a weight that changes over the course of training. Its integral
is the source's share of the mix; its running integral says how much of the
source training has asked for at any time. Turned around, it gives the time at
which each document's words are due, and documents sorted by that time are the
training order.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Weights at evenly spaced times from start to end, linear in between. Their means are 5, 2 and 1.
SCHEDULES = ((6.0, 4.0), (1.0, 3.0), (0.0, 2.0))
MAX_EPOCHS = 3


def _areas(schedule: Sequence[float]) -> list[float]:
    """Integral of each piece of a schedule; the whole course takes one unit of time."""
    pieces = len(schedule) - 1
    return [(a + b) / 2 / pieces for a, b in zip(schedule, schedule[1:], strict=False)]


def _time_at(share: Column, schedule: Sequence[float]) -> Column:
    """When the schedule has used up this share of its integral."""
    areas, pieces = _areas(schedule), len(schedule) - 1
    need, time, before = share * sum(areas), F.lit(1.0), sum(areas)
    for i in reversed(range(pieces)):
        before -= areas[i]
        a, slope = schedule[i], schedule[i + 1] - schedule[i]
        rest = (need - before) * pieces  # = a x + slope x^2 / 2, with x from 0 to 1 within the piece
        if slope:
            x = (F.sqrt(F.greatest(F.lit(0.0), a * a + 2 * slope * rest)) - a) / slope
        else:
            x = rest / a if a else F.lit(0.0)
        inside = (i + F.least(F.lit(1.0), F.greatest(F.lit(0.0), x))) / pieces
        time = F.when(need <= before + areas[i], inside).otherwise(time)
    return time


def targets(sizes: DataFrame, schedules: Sequence[Sequence[float]] = SCHEDULES, max_epochs: float = MAX_EPOCHS) -> DataFrame:
    """Words to take from each source.

    ``sizes`` has one row per ``source`` with ``source_size``. Sources by code
    point, null last, get the schedules in turn. They share the sum of all sizes
    by weight; a source is asked for at most ``max_epochs`` times its size, and
    what is left over is shared among the others by weight. Adds ``turn`` (index
    of the schedule) and ``target``.
    """
    weights = F.array(*[F.lit(float(sum(_areas(s)))) for s in schedules])
    every = Window.partitionBy(F.lit(0))  # one row per source
    place = F.row_number().over(every.orderBy(F.col("source").asc_nulls_last())) - 1
    ranked = sizes.withColumn("turn", place % len(schedules)).withColumn("weight", F.element_at(weights, F.col("turn") + 1))
    # Sources reach their limit in the order of limit by weight. The common level is the first at which the rest fits.
    cap = F.col("source_size") * float(max_epochs)
    order = every.orderBy(cap / F.col("weight"), F.col("source").asc_nulls_last())
    before = F.coalesce(F.sum(cap).over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    rest = F.sum("weight").over(order.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    level = (F.sum("source_size").over(every) - before) / rest
    fits = F.when(level <= cap / F.col("weight"), level)
    levels = ranked.withColumn("fits", fits)
    common = F.max("fits").over(every)
    return levels.select(
        "source", "source_size", "turn", F.least(cap, F.coalesce(common, F.lit(0.0)) * F.col("weight")).alias("target")
    )


def mix(
    documents: DataFrame,
    size: Column,
    schedules: Sequence[Sequence[float]] = SCHEDULES,
    max_epochs: float = MAX_EPOCHS,
    into: str = "mix",
) -> DataFrame:
    """Add what the mix takes of each document, as a struct column ``into``.

    ``documents`` needs ``doc_id`` and ``source``; ``size`` counts a document's
    words (null counts as 0). The struct holds ``size``, ``source_size``,
    ``target``, ``copies`` and ``times``: when each copy is due, between 0 and 1.
    All documents of a source are taken equally often, but for one more copy of
    those that come first in an order by hash, until the target is met. So a
    source's taken words miss its target by half a document at most, and reruns
    agree. Null sources are one source. A column named ``into`` is replaced.

    Words are summed within (source, hash range) groups, so a source that holds
    most documents is spread over many tasks.
    """
    spark = documents.sparkSession
    groups = 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    columns = [c for c in documents.columns if c != into]
    rows = documents.select(
        F.struct(*[F.col(f"`{c}`") for c in columns]).alias("row"),
        "source",
        F.coalesce(size, F.lit(0)).cast("long").alias("size"),
        F.xxhash64(*[F.col(f"`{c}`") for c in columns]).alias("key"),
    ).withColumn("group", F.shiftright(F.shiftrightunsigned("key", 34) * groups, 30))
    sums = rows.groupBy("source", "group").agg(F.sum("size").alias("words"))
    wanted = targets(sums.groupBy("source").agg(F.sum("words").alias("source_size")), schedules, max_epochs)
    earlier = Window.partitionBy("source").orderBy("group").rowsBetween(Window.unboundedPreceding, -1)
    starts = sums.select("source", "group", F.coalesce(F.sum("words").over(earlier), F.lit(0)).alias("before"))
    plan = (
        starts.join(wanted.withColumnRenamed("source", "_source"), F.expr("source <=> _source"))
        .drop("source")
        .withColumnRenamed("group", "_group")
    )

    within = Window.partitionBy("source", "group").orderBy("key", "size").rowsBetween(Window.unboundedPreceding, 0)
    summed = rows.withColumn("upto", F.sum("size").over(within)).join(plan, F.expr("source <=> _source AND group = _group"))
    middle = F.col("before") + F.col("upto") - F.col("size") / 2
    epochs = F.when(F.col("target") > 0, F.least(F.lit(float(max_epochs)), F.expr("target / source_size"))).otherwise(0.0)
    whole = F.floor(epochs)
    again = F.when(middle < (epochs - whole) * F.col("source_size"), 1).otherwise(0)
    taken = summed.withColumn("middle", middle).withColumn("copies", (whole + again).cast("int"))

    def due(epoch: Column) -> Column:
        share, time = (epoch * F.col("source_size") + F.col("middle")) / F.col("target"), F.lit(None).cast("double")
        for turn, schedule in enumerate(schedules):
            time = F.when(F.col("turn") == turn, _time_at(share, schedule)).otherwise(time)
        return time

    times = F.when(F.col("copies") > 0, F.transform(F.sequence(F.lit(0), F.col("copies") - 1), due))
    none = F.array().cast("array<double>")
    found = F.struct("size", "source_size", "target", "copies", F.coalesce(times, none).alias("times"))
    return taken.select("row.*", found.alias(into))


def training_order(mixed: DataFrame, into: str = "mix", due: str | None = None) -> DataFrame:
    """The documents of a mix in the order in which training sees them, one row per copy, without the column ``into``.

    Copies due at the same time are in order of doc_id. With ``due``, a column of
    that name (replaced if there is one) says when each copy is due.
    """
    columns = [F.col(f"`{c}`") for c in mixed.columns if c not in (into, due)]
    timed = mixed.select(F.struct(*columns).alias("row"), F.explode(f"`{into}`.times").alias("time"))
    return timed.orderBy("time", "row.doc_id").select("row.*", *([F.col("time").alias(due)] if due else []))


def words(text: Column) -> Column:
    """Number of words between ASCII blanks."""
    return F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+"))
