"""Find repeated lines, also those one word away from an earlier one.

Two lines are one edit apart (a word replaced, put in or left out) exactly when
leaving out at most one word of each, at the same place, makes them equal. So
every line emits a hash for each way to leave out a word, and one for each gap in
which the other line may have a word more; lines that share a hash are near
copies. All lines that share one are near copies of each other, which is why only
the earliest of them has to be joined back.

Most lines have no near copy at all. One edit leaves the first or the last half of
a line alone, so only lines that share such a half with another line emit variants.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.operators.components import saved
from strata.operators.joins import broadcast_if_small

#: A bit map of line hashes has so many rows of 256 bits each.
MAP_ROWS = 1 << 18
#: Shorter lines are only removed when they repeat exactly: one word is too much of them.
MIN_WORDS = 5


def _variants(lines: DataFrame) -> DataFrame:
    """(hash, place, variant): a hash for each way to leave out one of the ``words``, and for each gap between them.

    Words before a place are hashed with their distance from the start, words
    after it with that from the end, and combined by exclusive or, so one
    running pass gives all places of a line.
    """
    n = F.size("words")
    words = lines.select("hash", "place", n.alias("n"), F.posexplode("words").alias("i", "word"))
    words = words.withColumns({"a": F.xxhash64("i", "word"), "z": F.xxhash64(F.col("n") - F.col("i"), "word")})
    line = Window.partitionBy("hash")
    before = line.orderBy("i").rowsBetween(Window.unboundedPreceding, -1)
    ahead = F.coalesce(F.bit_xor("a").over(before), F.lit(0))
    after = F.bit_xor("z").over(line).bitwiseXOR(F.coalesce(F.bit_xor("z").over(before), F.lit(0)))
    known = words.select("hash", "place", "n", "i", "a", "z", ahead.alias("ahead"), after.alias("after"))
    without = F.xxhash64("i", "ahead", F.col("after").bitwiseXOR(F.col("z")))
    gap = F.xxhash64("i", "ahead", "after")
    end = F.when(F.col("i") == F.col("n") - 1, F.xxhash64("n", F.col("ahead").bitwiseXOR(F.col("a")), F.lit(0).cast("long")))
    variants = known.select("hash", "place", F.explode(F.array(without, gap, end)).alias("variant"))
    return variants.where("variant IS NOT NULL")


def _halves(line: Column, min_words: int) -> dict[str, Column]:
    """Hashes of the first and last half of a line of ``min_words`` words or more, else nulls.

    Halves are rounded down to few lengths. Where a line one word shorter has
    shorter halves, the line gets those too, so that the two can meet.
    """
    step = max(1, (min_words - 2) // 2)
    n = F.length(line) - F.length(F.replace(line, F.lit(" "), F.lit(""))) + 1

    def half(words: Column) -> Column:
        return (F.floor((words - 1) / (2 * step)) * step).cast("int")

    own, shorter = half(n), half(n - 1)
    also = (n >= min_words) & (own != shorter)
    return {
        "ahead": F.when(n >= min_words, F.xxhash64(F.lit(0), F.call_function("substring_index", line, F.lit(" "), own))),
        "after": F.when(n >= min_words, F.xxhash64(F.lit(1), F.call_function("substring_index", line, F.lit(" "), -own))),
        "shorter_ahead": F.when(also, F.xxhash64(F.lit(0), F.call_function("substring_index", line, F.lit(" "), shorter))),
        "shorter_after": F.when(also, F.xxhash64(F.lit(1), F.call_function("substring_index", line, F.lit(" "), -shorter))),
    }


def one_edit_apart(a: Column, b: Column) -> Column:
    """Whether two arrays of words differ by one replaced, added or missing word at most."""

    def common(x: Column, y: Column) -> Column:
        both = F.least(F.size(x), F.size(y))
        differs = F.array_position(F.zip_with(F.slice(x, 1, both), F.slice(y, 1, both), lambda u, v: u != v), True)
        return F.when(differs > 0, differs - 1).otherwise(both)

    return common(a, b) + common(F.reverse(a), F.reverse(b)) >= F.greatest(F.size(a), F.size(b)) - 1


def split_lines(documents: DataFrame) -> DataFrame:
    """(doc_id, line, text) for every line that isn't blank; lines count from 0, a null doc_id as the largest."""
    lines = documents.select(
        F.coalesce(F.col("doc_id").cast("long"), F.lit((1 << 63) - 1)).alias("doc_id"),
        F.posexplode(F.split("text", "\n")).alias("line", "text"),
    )
    return lines.withColumn("text", F.btrim("text", F.lit(" \t\x0b\x0c\r"))).where("text <> ''")


def possibly_among(lines: DataFrame, chosen: DataFrame) -> DataFrame:
    """Rows of ``lines`` whose ``hash`` has its bit set in a map of the hashes in ``chosen``.

    Lets through every row that a join would keep and few others, before any row
    is shuffled. The map has at most MAP_ROWS rows, whatever the input, so it can
    always be broadcast.
    """
    row, bit = F.pmod("hash", F.lit(MAP_ROWS)), F.shiftrightunsigned("hash", 18)
    word, place = F.pmod(F.shiftright(bit, 6), F.lit(4)), F.pmod(bit, F.lit(64)).cast("int")
    names = [f"_bits{i}" for i in range(4)]
    masks = [F.bit_or(F.when(F.col("word") == i, F.expr("shiftleft(1L, place)")).otherwise(0)).alias(c) for i, c in enumerate(names)]
    marks = chosen.select(row.alias("_row"), word.alias("word"), place.alias("place")).groupBy("_row").agg(*masks)
    own = F.when(word == 0, F.col(names[0])).when(word == 1, F.col(names[1])).when(word == 2, F.col(names[2])).otherwise(F.col(names[3]))
    return lines.join(F.broadcast(marks), row == F.col("_row")).where(F.getbit(own, place) == 1).drop("_row", *names)


def repeated_lines(documents: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """Lines that repeat an earlier one.

    A line is what stands between line feeds, without blanks at its ends; its
    words are what stands between single spaces. Lines are in order of doc_id,
    then place. A line goes if an earlier one is equal or, where both have
    ``min_words`` words or more, differs by one word. Lines are judged on the
    input, so near copies of a removed line go too. Blank lines stay. Returns
    ``doc_id`` (null ids as the largest long) and ``line``. Repeated rows don't
    repeat each other.
    """
    lines = split_lines(documents).withColumn("hash", F.xxhash64("text"))
    # One number for (doc_id, line), so that minima fit in hash aggregates.
    lines = lines.withColumn("place", F.expr("cast(doc_id AS decimal(19, 0)) * 4294967296 + line"))
    halves = _halves(F.col("text"), min_words)
    keys = [F.first(half).alias(name) for name, half in halves.items()]
    distinct = saved(lines.groupBy("hash").agg(F.min("place").alias("place"), *keys))

    half = distinct.select("hash", "place", F.explode(F.array(*halves)).alias("half")).where("half IS NOT NULL")
    shared = half.groupBy("half").count().where("count > 1")
    chosen = saved(half.join(shared, "half", "left_semi").select("hash", "place").distinct())
    # Documents that share a doc_id have different lines at one place, so lines go by their hash.
    near = possibly_among(lines, chosen).join(broadcast_if_small(chosen), ["hash", "place"]).groupBy("hash")
    near = saved(near.agg(F.min("place").alias("place"), F.first(F.split("text", " ")).alias("words")))
    variants = _variants(near)
    first = variants.groupBy("variant").agg(
        F.min("place").alias("first"), F.min_by("hash", "place").alias("first_hash"), F.count("*").alias("n")
    )
    pairs = variants.join(first.where("n > 1"), "variant").where("first < place").select("hash", "first", "first_hash").distinct()
    checked = (
        pairs.join(near.select("hash", F.col("words").alias("own")), "hash")
        .join(near.select(F.col("hash").alias("first_hash"), "words"), "first_hash")
        .where(one_edit_apart(F.col("own"), F.col("words")))
        .groupBy("hash")
        .agg(F.min("first").alias("near"))
    )
    earliest = distinct.join(checked, "hash", "left").select("hash", F.least("place", "near").alias("first"))
    return lines.select("doc_id", "line", "hash", "place").join(earliest, "hash").where("first < place").select("doc_id", "line")


def line_counts(documents: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """Lines and removed lines of every document, and which lines those are.

    Returns one row per input row: ``doc_id``, ``n_lines`` (0 for a null text),
    ``n_removed`` and ``removed``, their places in ascending order. Rows that
    share a doc_id share their removed lines.
    """
    gone = repeated_lines(documents, min_words).groupBy("doc_id").agg(F.sort_array(F.collect_set("line")).alias("removed"))
    rows = documents.select("doc_id", F.coalesce(F.size(F.split("text", "\n")), F.lit(0)).alias("n_lines"))
    key = F.coalesce(F.col("doc_id").cast("long"), F.lit((1 << 63) - 1))
    found = rows.join(gone.withColumnRenamed("doc_id", "_doc_id"), key == F.col("_doc_id"), "left")
    removed = F.coalesce("removed", F.array().cast("array<int>"))
    return found.select("doc_id", "n_lines", F.size(removed).alias("n_removed"), removed.alias("removed"))
