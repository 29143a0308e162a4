"""Cut rows into ranges of a key that hold nearly equal sizes, by sampled splitters.

A sample in which each row's chance grows with its size gives quantiles of the
key. At most ``COARSE_RANGES`` of them pass through the driver, whatever the
input. Ranges that turn out overfull, as all do in a large corpus, are cut again
on the executors, by a second sample of their own.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from strata.operators.components import saved
from strata.operators.keys import bucket_of

COARSE_RANGES = 1024
SAMPLES_PER_RANGE = 16
#: Most splitters that are broadcast, about 40 bytes each for a short key; beyond it, rows are joined to them.
BROADCAST_SPLITTERS = 1 << 20


def _drawn(rows: DataFrame, unit: float, name: str) -> DataFrame:
    """A sample of ``rows`` with a row's ``weight``: one unit, or its own size if that is larger."""
    fraction = F.shiftrightunsigned(F.xxhash64("at", F.lit(name)), 11) / float(1 << 53)
    return rows.where(fraction < F.col("size") / unit).withColumn(
        "weight", F.greatest(F.col("size").cast("double"), F.lit(unit))
    )


def splitters(rows: DataFrame, total: int, ranges: int, samples_per_range: int = SAMPLES_PER_RANGE) -> list[Row]:
    """Places that cut ``rows`` (at, size) into about ``ranges`` ranges of equal size.

    Collects about ``ranges`` * ``samples_per_range`` places.
    """
    drawn = _drawn(rows, max(1, total) / (ranges * samples_per_range), "sample")
    points = drawn.agg(F.sort_array(F.collect_list(F.struct("at", "weight")))).first()[0]
    share, done, cuts = sum(p["weight"] for p in points) / ranges, 0.0, []
    for point in points:
        upto = done + point["weight"]
        if upto // share > done // share and (not cuts or cuts[-1] != point["at"]):
            cuts.append(point["at"])
        done = upto
    return cuts


def _number_below(cuts: Column, at: Column) -> Column:
    """How many of the sorted ``cuts`` lie below ``at``, by binary search; 0 where there are none."""

    def halve(found: Column, _: Column) -> Column:
        middle = F.floor((found["low"] + found["high"]) / 2).cast("int")
        below = (found["low"] < found["high"]) & (F.get(cuts, middle) < at)
        return F.struct(
            F.when(below, middle + 1).otherwise(found["low"]).alias("low"),
            F.when(below, found["high"]).otherwise(F.least(middle, found["high"])).alias("high"),
        )

    steps = F.sequence(F.lit(1), F.length(F.bin(F.size(cuts))).cast("int"))
    whole = F.struct(F.lit(0).alias("low"), F.size(cuts).alias("high"))
    return F.coalesce(F.aggregate(steps, whole, halve, lambda found: found["low"]), F.lit(0))


def range_numbers(
    keys: DataFrame, total: int, share: int, most: int, least: int = 1, coarse_ranges: int = COARSE_RANGES
) -> Callable[[DataFrame], DataFrame]:
    """A function that adds ``range``, a number that grows with ``at``, to rows with a column ``at``.

    ``keys`` has ``at`` and ``size`` of all rows, and ``total`` is the sum of the
    sizes. Ranges hold about ``share`` each, but there are ``least`` of them or
    more; one that holds more than ``most`` is cut again. Rows with the same
    ``at`` share a range, however large. ``keys`` is read several times.
    """
    bounds = splitters(keys, total, min(coarse_ranges, max(least, total // share, 1)))
    kind = keys.schema["at"].dataType

    def coarse(rows: DataFrame) -> DataFrame:
        return rows.withColumn("range", F.shiftleft(bucket_of(F.col("at"), bounds, kind).cast("long"), 32))

    held = coarse(keys).groupBy("range").agg(F.sum("size").alias("held")).where(F.col("held") > most)
    overfull = [r["range"] for r in held.collect()]  # no more than there are coarse ranges
    if not overfull:
        return coarse
    drawn = _drawn(coarse(keys).where(F.col("range").isin(overfull)), max(1.0, share / SAMPLES_PER_RANGE), "second sample")
    upto = F.sum("weight").over(Window.partitionBy("range").orderBy("at").rowsBetween(Window.unboundedPreceding, 0))
    ends = F.floor(upto / share) > F.floor((upto - F.col("weight")) / share)
    cuts = drawn.withColumn("ends", ends).where("ends").groupBy("range").agg(F.sort_array(F.collect_set("at")).alias("cuts"))
    cuts = saved(cuts)
    if total // share <= BROADCAST_SPLITTERS:
        cuts = F.broadcast(cuts)

    def fine(rows: DataFrame) -> DataFrame:
        piece = _number_below(F.col("cuts"), F.col("at"))
        return coarse(rows).join(cuts, "range", "left").withColumn("range", F.col("range") + piece).drop("cuts")

    return fine
