"""Remove passages that repeat an earlier document, by fixed-block anchors.

Any window of w words contains one whole block when a document is cut into
blocks of (w + 1) // 2 words. So the blocks of all documents form a sparse
index, and every rolling run of that many words probes it. Around the hits, whole
windows are compared between documents, and windows that follow each other
join into maximal repeats.

Documents are dealt into ranges of doc_id of a few megabytes each. A range sends
each hash once, however often it occurs there, to the part of the index that
owns it, and gets back one bit per hash. So a passage that fills a third of the
corpus costs one entry per range, not one per occurrence.
"""

from __future__ import annotations

import math
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.ranges import range_numbers
from strata.llm.tokens import SPACED, slices, split_words
from strata.operators.components import saved

WINDOW_WORDS = 13
RANGE_BYTES = 8 << 20
#: Text whose hashes one part of the index holds.
PART_BYTES = 64 << 20
SLICE_BYTES = 2 << 20

MESSAGE = pa.schema([("part", pa.int64()), ("block", pa.int64()), ("hashes", pa.binary()), ("flags", pa.binary())])
MESSAGE_TYPE = "part long, block long, hashes binary, flags binary"
ANSWER = pa.schema([("block", pa.int64()), ("part", pa.int64()), ("bits", pa.binary())])
ANSWER_TYPE = "block long, part long, bits binary"
RESULT = pa.schema(
    [("doc_id", pa.int64()), ("n_words", pa.int64()), ("n_removed", pa.int64()), ("kept", pa.string())]
)
RESULT_TYPE = "doc_id long, n_words long, n_removed long, kept string"


def _ordered(documents: pa.Table) -> pa.Table:
    return documents.sort_by([("doc_id", "ascending")])  # null ids come last


def _owners(documents: pa.Table) -> np.ndarray:
    """Rank of each row's doc_id; equal ids share it."""
    ids = documents["doc_id"].fill_null(np.iinfo(np.int64).max).to_numpy()
    return np.cumsum(np.concatenate([[0], ids[1:] != ids[:-1]])) if len(ids) else np.zeros(0, np.int64)


def _grams(texts: pa.Array, n: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash, validity and text of the n words from every word on, sliced to bound memory."""
    parts = []
    for start, some in slices(texts, SLICE_BYTES):
        words = split_words(some, SPACED)
        parts.append((words.ngrams(n), words.whole(n), words.text_of() + start, words.first[:-1]))
    if not parts:
        return np.zeros(0, np.uint64), np.zeros(0, bool), np.zeros(0, np.int64)
    return tuple(np.concatenate([p[i] for p in parts]) for i in range(3))


def _send(block: int, hashes: np.ndarray, flags: np.ndarray, n_parts: int, dtype: type) -> pa.Table:
    """Sorted distinct hashes, cut by owner; ``dtype`` says how many bits of each travel."""
    owner = ((hashes >> np.uint64(32)) * np.uint64(n_parts)) >> np.uint64(32)
    cuts = np.searchsorted(owner, np.arange(n_parts + 1))
    rows = [(p, cuts[p], cuts[p + 1]) for p in range(n_parts) if cuts[p] < cuts[p + 1]]
    short = hashes.astype(dtype)
    return pa.Table.from_arrays(
        [
            pa.array([p for p, _, _ in rows], pa.int64()),
            pa.array([block] * len(rows), pa.int64()),
            pa.array([short[a:b].tobytes() for _, a, b in rows], pa.binary()),
            pa.array([np.packbits(flags[a:b], axis=0).tobytes() for _, a, b in rows], pa.binary()),
        ],
        schema=MESSAGE,
    )


def _answer(dtype: type, decide: Callable) -> Callable[[pa.Table], pa.Table]:
    """For one part of the index: bits that ``decide`` finds for each hash of each message."""

    def answer(messages: pa.Table) -> pa.Table:
        blocks = messages["block"].to_pylist()
        sent = [np.frombuffer(x.as_buffer(), dtype) for x in messages["hashes"]]
        flags = [
            np.unpackbits(np.frombuffer(x.as_buffer(), np.uint8).reshape(-1, 2), axis=0, count=len(h))
            for x, h in zip(messages["flags"], sent, strict=True)
        ]
        ends = np.cumsum([len(h) for h in sent])
        values, group = np.unique(np.concatenate(sent), return_inverse=True)
        source = np.repeat(np.array(blocks), np.diff(ends, prepend=0))
        bits = decide(len(values), group, source, np.concatenate(flags))
        packed = [np.packbits(x).tobytes() for x in np.split(bits, ends[:-1])]
        return pa.Table.from_arrays([pa.array(blocks, pa.int64()), messages["part"], pa.array(packed)], schema=ANSWER)

    return answer


def _anchored(n: int, group: np.ndarray, source: np.ndarray, flags: np.ndarray) -> np.ndarray:
    """Hashes that are a reference block somewhere and occur in two documents."""
    block = np.bincount(group, flags[:, 0], n) > 0
    several = (np.bincount(group, minlength=n) > 1) | (np.bincount(group, flags[:, 1], n) > 0)
    return (block & several)[group]


def _earlier(n: int, group: np.ndarray, source: np.ndarray, flags: np.ndarray) -> np.ndarray:
    """Hashes that also occur in an earlier range."""
    first = np.full(n, np.iinfo(np.int64).max)
    np.minimum.at(first, group, source)
    return source > first[group]


def _received(answers: pa.Table, sizes: np.ndarray) -> np.ndarray:
    """Bits of all parts in the order in which the hashes were sent."""
    bits = {p: b for p, b in zip(answers["part"].to_pylist(), answers["bits"], strict=True)}
    found = [
        np.unpackbits(np.frombuffer(bits[p].as_buffer(), np.uint8), count=n) for p, n in enumerate(sizes) if n
    ]
    return np.concatenate(found).astype(bool) if found else np.zeros(0, bool)


def _sizes(hashes: np.ndarray, n_parts: int) -> np.ndarray:
    owner = ((hashes >> np.uint64(32)) * np.uint64(n_parts)) >> np.uint64(32)
    return np.bincount(owner.astype(np.int64), minlength=n_parts)


class Finder:
    """The steps on one range of documents; each starts from the texts, so nothing has to be kept between them."""

    def __init__(self, window: int, n_parts: int) -> None:
        self.window, self.n_parts, self.block = window, n_parts, (window + 1) // 2

    def anchors(self, documents: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Distinct hashes of all rolling runs, their flags, the hash of each position, and which positions count."""
        texts = documents["text"].combine_chunks()
        hashes, whole, text = _grams(texts, self.block)
        first = np.searchsorted(text, np.arange(len(texts)))
        at = np.flatnonzero(whole)
        values, group = np.unique(hashes[at], return_inverse=True)
        reference = (at - first[text[at]]) % self.block == 0
        owner = _owners(documents)[text[at]]
        low, high = np.full(len(values), len(texts)), np.full(len(values), -1)
        np.minimum.at(low, group, owner)
        np.maximum.at(high, group, owner)
        flags = np.stack([np.bincount(group, reference, len(values)) > 0, low != high], axis=1)
        spread = np.full(len(hashes), -1)
        spread[at] = group
        return values, flags, spread, text

    def probe(self, documents: pa.Table) -> pa.Table:
        block = documents["block"][0].as_py()
        values, flags, _, _ = self.anchors(_ordered(documents))
        return _send(block, values, flags, self.n_parts, np.uint32)

    def windows(self, documents: pa.Table, hits: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Positions, hashes and texts of the windows around hit anchors."""
        values, _, spread, _ = self.anchors(documents)
        anchored = np.append(_received(hits, _sizes(values, self.n_parts)), False)[spread]
        hashes, whole, text = _grams(documents["text"].combine_chunks(), self.window)
        total = np.concatenate([[0], np.cumsum(anchored)])
        at = np.flatnonzero(whole)
        at = at[total[at + self.window - self.block + 1] > total[at]]
        return at, hashes[at], text[at]

    def extend(self, documents: pa.Table, hits: pa.Table) -> pa.Table:
        if not documents.num_rows:
            return MESSAGE.empty_table()
        _, hashes, _ = self.windows(_ordered(documents), hits)
        values = np.unique(hashes)
        flags = np.zeros((len(values), 2), bool)
        return _send(documents["block"][0].as_py(), values, flags, self.n_parts, np.uint64)

    def remove(self, documents: pa.Table, answers: pa.Table) -> pa.Table:
        if not documents.num_rows:
            return RESULT.empty_table()
        documents = _ordered(documents)
        hits = answers.filter(pc.equal(answers["step"], 0))
        repeats = answers.filter(pc.equal(answers["step"], 1))
        at, hashes, text = self.windows(documents, hits)
        values, group = np.unique(hashes, return_inverse=True)
        earlier = _received(repeats, _sizes(values, self.n_parts))
        owner = _owners(documents)[text]
        first = np.full(len(values), documents.num_rows)
        np.minimum.at(first, group, owner)
        return self.cut(documents, at[earlier[group] | (owner > first[group])])

    def cut(self, documents: pa.Table, repeated: np.ndarray) -> pa.Table:
        """Drop the words under the repeated windows, given by their first words."""
        texts, done, out = documents["text"].combine_chunks(), 0, []
        for start, some in slices(texts, SLICE_BYTES):
            words = split_words(some, SPACED)
            n = len(words.hashes)
            here = repeated[(repeated >= done) & (repeated < done + n)] - done
            done += n
            change = np.zeros(n + 1, np.int64)
            change[here] += 1
            np.subtract.at(change, here + self.window, 1)
            gone = np.cumsum(change[:-1]) > 0
            raw, starts, ends = words.data.tobytes(), words.starts, words.ends
            for i in range(len(some)):
                a, b = words.first[i], words.first[i + 1]
                if gone[a:b].any():
                    left = np.flatnonzero(~gone[a:b]) + a
                    kept = b" ".join([raw[s:e] for s, e in zip(starts[left].tolist(), ends[left].tolist(), strict=True)])
                else:
                    left = range(b - a)
                    kept = b" ".join(raw[starts[a] : ends[b - 1]].split()) if b > a else b""
                out.append((documents["doc_id"][start + i].as_py(), b - a, b - a - len(left), kept.decode()))
        columns = list(zip(*out, strict=True)) or [[]] * 4
        return pa.Table.from_arrays([pa.array(c, t.type) for c, t in zip(columns, RESULT, strict=True)], schema=RESULT)


def remove_repeats(documents: DataFrame, window: int = WINDOW_WORDS, range_bytes: int = RANGE_BYTES) -> DataFrame:
    """Texts without the words of any window that also starts in a document with a smaller doc_id.

    A window is ``window`` consecutive words of one document; words are
    separated by ASCII blanks and compared unchanged. Windows are judged on the
    input, not on what is left. Returns one row per input row: ``doc_id``,
    ``n_words``, ``n_removed`` and ``kept``, the other words joined by one space.
    Null texts have no words. A null doc_id counts as the largest. Rows with
    the same doc_id don't repeat each other. Other columns are ignored.

    Windows are compared by 64-bit hashes. Each range of doc_ids holds about
    ``range_bytes`` of text, and hardly ever more than twice that beside a longer
    document; it is processed as a whole.
    """
    spark = documents.sparkSession
    slim = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    at = F.struct(F.col("doc_id").isNull().alias("none"), "doc_id").alias("at")
    keys = saved(slim.select(at, (F.coalesce(F.octet_length("text"), F.lit(0)) + 1).cast("long").alias("size")))
    rows, size = keys.agg(F.count("*"), F.sum("size")).first()
    n_tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    n_parts = max(n_tasks, math.ceil((size or 0) / PART_BYTES))
    ranged = range_numbers(keys, size or 0, range_bytes, 2 * range_bytes, min(n_tasks, rows or 1))
    finder = Finder(window, n_parts)
    dealt = ranged(slim.select("doc_id", "text", at)).select("doc_id", "text", F.col("range").alias("block"))
    dealt = dealt.repartition(n_parts, "block")
    ranges = dealt.groupBy("block")
    hits = (
        ranges.applyInArrow(lambda documents: finder.probe(documents), MESSAGE_TYPE)
        .groupBy("part")
        .applyInArrow(_answer(np.uint32, _anchored), ANSWER_TYPE)
    )
    repeats = (
        ranges.cogroup(hits.groupBy("block"))
        .applyInArrow(lambda documents, found: finder.extend(documents, found), MESSAGE_TYPE)
        .groupBy("part")
        .applyInArrow(_answer(np.uint64, _earlier), ANSWER_TYPE)
    )
    answers = hits.withColumn("step", F.lit(0)).unionByName(repeats.withColumn("step", F.lit(1)))
    return ranges.cogroup(answers.groupBy("block")).applyInArrow(lambda documents, found: finder.remove(documents, found), RESULT_TYPE)
