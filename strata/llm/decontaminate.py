"""Find benchmark passages in training documents with suffix arrays.

Each batch of documents becomes a suffix array over its words, sorted to the
depth of one window. Every suffix of every benchmark item is looked up in it by
binary search, one word deeper at a time, which gives all places where a window
of the item occurs verbatim; neighbouring places on one diagonal join into
maximal matches. The benchmark is a stated query set: it goes to the executors in
blocks of bounded size, one after the other, and every document is searched for
all of them.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.llm.tokens import ALPHANUMERIC, slices, split_words
from strata.operators.components import saved

WINDOW_WORDS = 10
BLOCK_BYTES = 16 << 20
SHARD_BYTES = 4 << 20

#: What one block's search says of a document; ``spans`` are its hit words, from and up to.
RESULT = pa.struct(
    [
        ("n_words", pa.int64()),
        ("spans", pa.list_(pa.struct([("start", pa.int64()), ("stop", pa.int64())]))),
        ("items", pa.list_(pa.int64())),
        ("longest", pa.int64()),
        ("longest_start", pa.int64()),
        ("longest_item", pa.int64()),
    ]
)
RESULT_TYPE = (
    "n_words long, spans array<struct<start: long, stop: long>>, items array<long>, "
    "longest long, longest_start long, longest_item long"
)


@dataclass
class Tests:
    """Words of the benchmark items of one block as ranks in its vocabulary (from 1; 0 ends an item)."""

    vocabulary: np.ndarray
    words: np.ndarray
    item: np.ndarray  # row in ``ids`` for each word
    starts: np.ndarray  # positions in ``words`` where a window begins
    lengths: np.ndarray  # words in that window
    ids: list[int | None]


def prepare(ids: list[int | None], texts: list[str | None], window: int) -> Tests:
    found = split_words(pa.array(texts, pa.string()), ALPHANUMERIC)
    vocabulary = np.unique(found.hashes)
    item, size = found.text_of(), np.diff(found.first)
    # One empty place after each item, so that no window runs into the next one.
    words = np.zeros(len(item) + len(ids), np.int64)
    at = np.arange(len(item)) + item
    words[at] = np.searchsorted(vocabulary, found.hashes) + 1
    left = found.first[1:][item] - np.arange(len(item))
    first = np.arange(len(item)) == found.first[:-1][item]
    begins = (left >= window) | first & (size[item] < window)
    items = np.zeros(len(words), np.int64)
    items[at] = item
    return Tests(vocabulary, words, items, at[begins], np.minimum(left, window)[begins], ids)


def suffix_array(ranks: np.ndarray, keep: np.ndarray, depth: int) -> np.ndarray:
    """Positions ``keep`` in the order of the ``depth`` words from each on."""
    return keep[np.lexsort([ranks[keep + d] for d in reversed(range(depth))])]


def _bound(words: np.ndarray, array: np.ndarray, low: np.ndarray, high: np.ndarray, want: np.ndarray) -> np.ndarray:
    """First place in array[low:high] whose word isn't below ``want``, for many ranges at once."""
    low, high = low.copy(), high.copy()
    while (open_ := low < high).any():
        mid = (low + high) // 2
        below = open_ & (words[array[np.minimum(mid, len(array) - 1)]] < want)
        low = np.where(below, mid + 1, low)
        high = np.where(open_ & ~below, mid, high)
    return low


def occurrences(ranks: np.ndarray, tests: Tests) -> tuple[np.ndarray, np.ndarray]:
    """All (position in ``ranks``, index of a benchmark window) at which the window occurs."""
    none = np.zeros(0, np.int64)
    if not len(tests.starts):
        return none, none
    shortest, deepest = int(tests.lengths.min()), int(tests.lengths.max())
    # Only suffixes that begin with enough benchmark words can match.
    gaps = np.concatenate([np.flatnonzero(ranks == 0), [len(ranks)]])
    reach = gaps[np.searchsorted(gaps, np.arange(len(ranks)))] - np.arange(len(ranks))
    keep = np.flatnonzero(reach >= shortest)
    if not len(keep):
        return none, none
    padded = np.concatenate([ranks, np.zeros(deepest, np.int64)])
    array = suffix_array(padded, keep, deepest)
    query = np.arange(len(tests.starts))
    low, high = np.zeros(len(query), np.int64), np.full(len(query), len(array))
    places, windows = [], []
    for depth in range(deepest):
        want = tests.words[tests.starts[query] + depth]
        deeper = padded[depth:]
        low, high = _bound(deeper, array, low, high, want), _bound(deeper, array, low, high, want + 1)
        alive = low < high
        query, low, high = query[alive], low[alive], high[alive]
        done = tests.lengths[query] == depth + 1
        for q, a, b in zip(query[done], low[done], high[done], strict=True):
            places.append(array[a:b])
            windows.append(np.full(b - a, q))
        query, low, high = query[~done], low[~done], high[~done]
    return (np.concatenate(places), np.concatenate(windows)) if places else (none, none)


def search(texts: pa.Array, tests: Tests) -> pa.Array:
    """Matches of one shard of documents with one block, as an array of RESULT."""
    found = split_words(texts, ALPHANUMERIC)
    text_of, n = found.text_of(), len(texts)
    hit = np.zeros(len(text_of) + 1, np.int64)
    items: list[set] = [set() for _ in range(n)]
    longest: list[tuple] = [(0, None, None)] * n
    if len(tests.vocabulary):
        place = np.minimum(np.searchsorted(tests.vocabulary, found.hashes), len(tests.vocabulary) - 1)
        ranks = np.zeros(len(text_of) + n, np.int64)
        ranks[np.arange(len(text_of)) + text_of] = np.where(tests.vocabulary[place] == found.hashes, place + 1, 0)
        spaced, window = occurrences(ranks, tests)
    else:
        spaced = window = np.zeros(0, np.int64)
    if len(spaced):
        position_of = np.full(len(ranks), -1)
        position_of[np.arange(len(text_of)) + text_of] = np.arange(len(text_of))
        at, length, start = position_of[spaced], tests.lengths[window], tests.starts[window]
        np.add.at(hit, at, 1)
        np.add.at(hit, at + length, -1)
        for text, item in np.unique(np.stack([text_of[at], tests.item[start]]), axis=1).T:
            items[text].add(tests.ids[item])
        # Matches that go on are neighbours on one diagonal of (document, benchmark).
        order = np.lexsort((spaced, spaced - start))
        spaced, start, length, at = spaced[order], start[order], length[order], at[order]
        new = np.concatenate([[True], (np.diff(spaced) != 1) | (np.diff(spaced - start) != 0)])
        begin = np.flatnonzero(new)
        end = np.concatenate([begin[1:], [len(new)]]) - 1
        size = at[end] + length[end] - at[begin]
        for i in np.lexsort((at[begin], -size)):
            text = text_of[at[begin[i]]]
            if size[i] > longest[text][0]:
                item = tests.ids[tests.item[start[begin[i]]]]
                longest[text] = (size[i], at[begin[i]] - found.first[text], item)
    inside = np.cumsum(hit[:-1]) > 0
    before, after = np.roll(inside, 1), np.roll(inside, -1)
    filled = found.first[:-1][np.diff(found.first) > 0]
    before[filled], after[filled - 1] = False, False
    starts, stops = np.flatnonzero(inside & ~before), np.flatnonzero(inside & ~after) + 1
    offset = found.first[text_of[starts]]
    spans = pa.StructArray.from_arrays([pa.array(starts - offset), pa.array(stops - offset)], names=["start", "stop"])
    named = [sorted(i for i in x if i is not None) for x in items]
    columns = [
        pa.array(np.diff(found.first)),
        pa.ListArray.from_arrays(pa.array(np.searchsorted(starts, found.first), pa.int32()), spans),
        pa.array(named, pa.list_(pa.int64())),
        *(pa.array([x[i] for x in longest], pa.int64()) for i in range(3)),
    ]
    return pa.StructArray.from_arrays(columns, fields=list(RESULT))


def _merged(found: Column) -> Column:
    """One document's results from several blocks as one."""
    none = F.struct(F.lit(0).cast("long").alias("n"), F.lit(0).cast("long").alias("end"))

    def add(so_far: Column, span: Column) -> Column:
        fresh = F.greatest(F.lit(0), span["stop"] - F.greatest(span["start"], so_far["end"]))
        return F.struct((so_far["n"] + fresh).alias("n"), F.greatest(so_far["end"], span["stop"]).alias("end"))

    spans = F.array_sort(F.flatten(F.transform(found, lambda x: x["spans"])))
    best = F.array_max(
        F.transform(
            found,
            lambda x: F.struct(
                x["longest"].alias("longest"), (-x["longest_start"]).alias("start"), x["longest_item"].alias("item")
            ),
        )
    )
    return F.struct(
        found[0]["n_words"].alias("n_words"),
        F.aggregate(spans, none, add, lambda x: x["n"]).alias("n_hit"),
        F.array_sort(F.array_distinct(F.flatten(F.transform(found, lambda x: x["items"])))).alias("items"),
        best["longest"].alias("longest"),
        (-best["start"]).alias("longest_start"),
        best["item"].alias("longest_item"),
    )


def find_passages(
    documents: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW_WORDS,
    block_bytes: int = BLOCK_BYTES,
    into: str = "found",
) -> DataFrame:
    """``documents`` with a column ``into`` that says what of ``benchmark`` (item_id, text) their texts hold.

    A window is ``window`` consecutive words of an item; an item with fewer
    words is one window, one without words, or null, has none. Words are runs
    of ASCII letters, digits and non-ASCII characters; A-Z count as a-z. The
    struct holds ``n_words``; ``n_hit``, the words inside any occurrence of a
    window; ``items``, the sorted ids of the items found (an item without id
    hits words but is not listed); and ``longest``, ``longest_start`` and
    ``longest_item``: length, first word and item of the longest verbatim match
    (the first such match on ties; 0 and nulls if there is none).

    The benchmark is searched for in blocks of about ``block_bytes``, so that the
    driver and every task hold one block at a time, whatever its size. Each
    further block costs one more pass over the texts, and only its hits are kept.
    """
    spark = benchmark.sparkSession
    size = benchmark.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n = math.ceil(size / block_bytes) or 1
    block = F.pmod(F.xxhash64("item_id", "text"), F.lit(n))

    def load(i: int):
        rows = benchmark.where(block == i).select("item_id", "text").collect()
        return spark.sparkContext.broadcast(prepare([r[0] for r in rows], [r[1] for r in rows], window))

    def finder(tests) -> Column:
        @F.arrow_udf(RESULT_TYPE)
        def find(texts: pa.Array) -> pa.Array:
            parts = [search(part, tests.value) for _, part in slices(texts, SHARD_BYTES)]
            return pa.concat_arrays(parts) if parts else pa.array([], RESULT)

        # Evaluated once per row, also where a filter on the result follows.
        return find.asNondeterministic()(F.col("text"))

    # A result depends on the text alone, so copies share what further blocks find.
    digest, key, more = F.sha2("text", 256), f"{into} in text", f"{into} before"
    hits = None
    for i in range(1, n):
        tests = load(i)
        some = documents.select(digest.alias(key), finder(tests).alias(more)).where(F.size(F.col(more)["spans"]) > 0)
        some = saved(some.dropDuplicates([key]))
        tests.unpersist()
        hits = some if hits is None else hits.unionByName(some)
    found = documents.withColumn(into, finder(load(0)))
    if hits is None:
        return found.withColumn(into, _merged(F.array(into)))
    hits = hits.groupBy(key).agg(F.collect_list(more).alias(more))  # one entry per block at most
    both = F.concat(F.array(into), F.coalesce(more, F.array().cast(hits.schema[more].dataType)))
    return found.join(hits, digest == F.col(key), "left").withColumn(into, _merged(both)).drop(key, more)


def remove_contaminated(documents: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """Documents that hold no window of any benchmark item; columns and repeats stay as they are."""
    rows = documents.select(F.struct(*[F.col(f"`{c}`") for c in documents.columns]).alias("row"), "text")
    return find_passages(rows, benchmark, window).where("found.n_hit = 0").select("row.*")
