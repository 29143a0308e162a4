"""Near-duplicate documents by SimHash.

Two fingerprints that differ in few bits also have nearly the same number of
set bits in every short segment: the Manhattan distance of the segment counts
never exceeds the number of differing bits. The counts are points of a grid,
so a range join on grid cells finds every pair within reach, and an exact
comparison of the fingerprints confirms it.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.llm.runs import runs
from strata.operators.components import connected_components, saved

SHINGLE_WORDS = 3
MAX_BITS = 3
SEED = 42


def fingerprint(text: str | None, words: int = SHINGLE_WORDS) -> int:
    """Majority bits of the XXH64 hashes of all word shingles, as an unsigned integer.

    A-Z count as a-z; words are separated by ASCII blanks. A text with fewer
    words than a shingle is one shingle; a text without words, or null, gets 0.
    """
    tokens = text.encode().lower().split() if text else []
    if not tokens:
        return 0
    joined = b" ".join(tokens)
    ends = np.cumsum(np.fromiter(map(len, tokens), np.int64, len(tokens)) + 1) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    width = min(words, len(tokens))
    spans = zip(starts[: len(tokens) - width + 1].tolist(), ends[width - 1 :].tolist(), strict=True)
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(joined[s:e], SEED) for s, e in spans), np.uint64, len(tokens) - width + 1)
    counts = np.zeros(64, np.int64)
    for i in range(0, len(hashes), 4096):
        bits = np.unpackbits(hashes[i : i + 4096].view(np.uint8), bitorder="little").reshape(-1, 64)
        counts += bits.sum(axis=0, dtype=np.uint16)
    return int(np.packbits(counts * 2 > len(hashes), bitorder="little").view(np.uint64)[0])


def fingerprint_column(text: Column, words: int = SHINGLE_WORDS) -> Column:
    """The fingerprint of a text column as a (signed) long."""

    @F.arrow_udf("long")
    def fingerprints(texts: pa.Array) -> pa.Array:
        found = np.fromiter((fingerprint(t.as_py(), words) for t in texts), np.uint64, len(texts))
        return pa.array(found.view(np.int64))

    return fingerprints(text)


def _cells(fp: Column) -> Column:
    """Grid cells of a fingerprint: of each half's sixteen 2-bit segment counts, the cell itself and those one up.

    Fingerprints at most three bits apart have a half whose counts differ by
    one at most, so one of the two emits the cell that the other lies in.
    """
    odd = F.lit(0x55555555)
    cells = []
    for half in (0, 1):
        lower, upper = (F.shiftrightunsigned(fp, 32 * half + i).bitwiseAND(odd) for i in (0, 1))
        own = lower + upper + F.lit(half << 40)
        cells.append(own)
        for i in range(0, 32, 2):
            count = F.shiftrightunsigned(own, i).bitwiseAND(F.lit(3))
            cells.append(F.when(count < 2, own + F.lit(1 << i)))
    return F.array(*cells)


def _forest(found: np.ndarray, max_bits: int) -> list[tuple[int, int]]:
    """Links that connect all fingerprints joined by chains of close pairs; at most one per fingerprint."""
    left, links = np.unique(found), []
    while len(left):
        queue, left = [left[0]], left[1:]
        while queue and len(left):
            near = np.bitwise_count(left ^ queue[-1]) <= max_bits
            at = queue.pop()
            links += [(at, x) for x in left[near]]
            queue += list(left[near])
            left = left[~near]
    return links


def similar_fingerprints(fingerprints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Links (a, b) between different fingerprints of column ``fingerprint``.

    Every pair within ``max_bits`` is connected by returned links, directly or
    through others as close; dense groups return a tree, not all their pairs.
    """
    if not 0 <= max_bits <= 3:
        raise ValueError("the grid covers distances of up to 3 bits")

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for run in runs(batches, "cell"):
            links = _forest(run["fingerprint"].to_numpy().view(np.uint64), max_bits)
            if links:
                a, b = np.array(links, np.uint64).view(np.int64).T
                yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], ["a", "b"])

    distinct = fingerprints.select("fingerprint").distinct()
    cells = distinct.select("fingerprint", F.explode(_cells(F.col("fingerprint"))).alias("cell")).where("cell IS NOT NULL")
    return cells.repartition("cell").sortWithinPartitions("cell").mapInArrow(link, "a long, b long").distinct()


def group_near_duplicates(
    documents: DataFrame, words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS, carry: Sequence[str] = ()
) -> DataFrame:
    """Fingerprint and group of every document.

    Returns one row per input row: ``doc_id``, ``fingerprint`` (long),
    ``component`` (one number per group) and ``component_id``, the smallest
    non-null doc_id of the group (null if it has none). Documents without
    words, nulls included, have fingerprint 0 and group like any other.
    Repeated rows stay repeated. Columns named in ``carry`` come along, others are ignored.
    """
    fingerprints = fingerprint_column(F.col("text"), words).alias("fingerprint")
    printed = saved(documents.select("doc_id", *carry, fingerprints))
    distinct = printed.groupBy("fingerprint").agg(F.min("doc_id").alias("first"))
    nodes = connected_components(similar_fingerprints(distinct, max_bits))
    known = distinct.join(nodes, F.col("fingerprint") == F.col("node"), "left").select(
        "fingerprint", "first", F.coalesce("component", "fingerprint").alias("component")
    )
    first = known.groupBy("component").agg(F.min("first").alias("component_id"))
    groups = known.join(first, "component").select("fingerprint", "component", "component_id")
    return printed.join(groups, "fingerprint").select("doc_id", *carry, "fingerprint", "component", "component_id")


def keep_one_of_each(documents: DataFrame, words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """One document of each group of near-duplicates: the one with the smallest doc_id, null ids last.

    All columns stay as they are. Repeated rows count as copies.
    """
    rows = documents.select(
        F.struct(*[F.col(f"`{c}`") for c in documents.columns]).alias("row"),
        "doc_id",
        "text",
        F.xxhash64("doc_id", "text").alias("key"),
    )
    groups = group_near_duplicates(rows, words, max_bits, carry=["key"])
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "key"))
    chosen = groups.groupBy("component").agg(first.alias("first")).select("first.key")
    return rows.select("row", "key").join(chosen, "key").dropDuplicates(["key"]).select("row.*")
