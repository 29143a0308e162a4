"""Aligning the tokens of two tokenizers over a corpus.

Both tokenizers cut the same bytes. Where both end a token, the text falls into
groups; within a group, tokens whose bytes overlap are linked. How often two
token ids are linked in the whole corpus tells which ids stand for each other.

Most groups hold one token of either side with the same bytes. A table from the
first tokenizer's ids to the second's recognises them, and they are counted in a
vector as long as the vocabulary. Only links of the other groups are shuffled.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.vocabularies import byte_tokenizer, id_type, piece_tokenizer, portions
from strata.operators.components import saved

#: Counts of so many of the most frequent pairs go to every task; other pairs are joined.
FREQUENT_PAIRS = 1 << 18
SLICE_BYTES = 1 << 20

Batches = Iterator[pa.RecordBatch]


class Sides:
    """Byte lengths of both vocabularies' tokens, and the second's id for the bytes of each id of the first."""

    def __init__(self, byte_path: str, piece_path: str):
        self.a, self.b = byte_tokenizer(byte_path), piece_tokenizer(piece_path)
        self.lengths = [np.array([len(t) for t in side.tokens], np.int64) for side in (self.a, self.b)]
        self.kinds = [id_type(side.size) for side in (self.a, self.b)]
        # Pieces come after the single bytes that some of them equal, and win.
        same = {token: i for i, token in enumerate(self.b.tokens) if token}
        self.same = np.array([same.get(token, -1) for token in self.a.tokens], np.int64)
        # Ids as text with what follows them: another token of the same side, or the next side or group.
        self.names = np.array(
            [f"{i}{mark}" for side, marks in ((self.a, ",|"), (self.b, ",;")) for mark in marks for i in range(side.size)], object
        )

    def encode(self, text: str | None) -> tuple[np.ndarray, np.ndarray]:
        """Ids of a text on both sides; none where either side's tokens don't spell a space and the text."""
        if text:
            spaced = " " + text
            a, b = self.a.encode_plain(spaced), self.b.encode(text)
            whole = spaced.encode()
            if all(b"".join(map(side.tokens.__getitem__, ids)) == whole for side, ids in ((self.a, a), (self.b, b))):
                return np.array(a, self.kinds[0]), np.array(b, self.kinds[1])
        return np.zeros(0, self.kinds[0]), np.zeros(0, self.kinds[1])


@lru_cache(maxsize=2)
def sides(byte_path: str, piece_path: str) -> Sides:
    return Sides(byte_path, piece_path)


@dataclass
class Links:
    """Linked tokens of several texts, in order."""

    a: np.ndarray  # ids of both sides
    b: np.ndarray
    text: np.ndarray  # index of the text
    alone: np.ndarray  # whether the two are a group of their own with the same bytes


@dataclass
class Aligned:
    a: np.ndarray  # ids of all texts
    b: np.ndarray
    n: tuple[np.ndarray, np.ndarray]  # tokens of each text on both sides
    group: tuple[np.ndarray, np.ndarray]  # group of each token on both sides
    groups: np.ndarray  # groups of each text
    links: Links


def align(both: Sides, batch: pa.RecordBatch) -> Aligned:
    """Groups and links of the texts whose ids a batch holds.

    The tokens of either side are laid end to end over all texts. Every text ends
    at the same byte on both, so no group spans two of them.
    """
    ids, ends, sizes = [], [], []
    for column, kind, lengths in zip(("a", "b"), both.kinds, both.lengths, strict=True):
        values = batch.column(column).to_pylist()
        sizes.append(np.array([len(v) // kind.itemsize for v in values], np.int64))
        ids.append(np.frombuffer(b"".join(values), kind).astype(np.int64))
        ends.append(np.cumsum(lengths[ids[-1]]))
    total = int(ends[0][-1]) if len(ends[0]) else 0
    marks = np.zeros(total + 1, np.int8)
    marks[ends[0]] = 1
    marks[ends[1]] += 2
    # Each stretch between two ends belongs to one token of either side: a link.
    at = np.flatnonzero(marks)
    mark = marks[at]
    is_a, is_b, common = mark & 1, mark >> 1, mark == 3
    index = [np.cumsum(side, dtype=np.int64) - side for side in (is_a, is_b)]
    group = np.cumsum(common) - common
    a, b = ids[0][index[0]], ids[1][index[1]]
    single = common & np.concatenate([[True], common[:-1]]) if len(at) else common
    text = np.repeat(np.arange(batch.num_rows), sizes[0])[index[0]]
    of = (group[is_a == 1], group[is_b == 1])
    groups = np.bincount(text[common], minlength=batch.num_rows)
    return Aligned(*ids, tuple(sizes), of, groups, Links(a, b, text, single & (both.same[a] == b)))


def _digests(both: Sides, found: Aligned) -> list[str]:
    """SHA-256 of each text's groups, written as ``a1,a2|b1;a3|b2,b3``; empty without tokens."""
    n_groups = int(found.groups.sum())
    per_group = [np.bincount(g, minlength=n_groups) for g in found.group]
    before = [np.concatenate([[0], np.cumsum(n)]) for n in per_group]
    names = np.empty(len(found.a) + len(found.b), object)
    first = 0
    for side, (ids, group, size) in enumerate(zip((found.a, found.b), found.group, (both.a.size, both.b.size), strict=True)):
        # In each group the first side's tokens come first.
        other = before[1][group] if side == 0 else before[0][group + 1]
        last = np.concatenate([group[1:] != group[:-1], [True]]) if len(group) else group
        names[np.arange(len(ids)) + other] = both.names[first + last * size + ids]
        first += 2 * size
    ends = np.cumsum(found.n[0] + found.n[1])
    texts = ("".join(names[end - n : end].tolist())[:-1] for end, n in zip(ends, found.n[0] + found.n[1], strict=True))
    return [hashlib.sha256(t.encode()).hexdigest() if t else "" for t in texts]


def _encode(paths: tuple[str, str]) -> Callable[[Batches], Batches]:
    def run(batches: Batches) -> Batches:
        both, row = sides(*paths), TaskContext.get().partitionId() << 33
        for batch in portions(batches, "text", SLICE_BYTES):
            found = [both.encode(text) for text in batch.column("text").to_pylist()]
            columns = [pa.array([pair[i].tobytes() for pair in found], pa.binary()) for i in (0, 1)]
            rows = pa.array(np.arange(row, row + len(found)))
            row += len(found)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), rows, *columns], ["doc_id", "row", "a", "b"])

    return run


def _table(**columns: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c) for c in columns.values()], list(columns))


def _count(paths: tuple[str, str]) -> Callable[[Batches], Batches]:
    """(a, b, n): how often ids are linked in a task."""

    def run(batches: Batches) -> Batches:
        both = sides(*paths)
        alone = np.zeros(both.a.size, np.int64)
        for batch in portions(batches, "a", SLICE_BYTES):
            links = align(both, batch).links
            alone += np.bincount(links.a[links.alone], minlength=len(alone))
            code, n = np.unique(links.a[~links.alone] * both.b.size + links.b[~links.alone], return_counts=True)
            yield _table(a=code // both.b.size, b=code % both.b.size, n=n)
        a = np.flatnonzero(alone)
        yield _table(a=a, b=both.same[a], n=alone[a])

    return run


@dataclass
class Counts:
    """Corpus-wide counts of frequent pairs, and whether each is the highest of its second id."""

    codes: np.ndarray  # rising
    n: np.ndarray
    best: np.ndarray

    def find(self, both: Sides, links: Links) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Which links have a known pair, with its count and flag."""
        if not len(self.codes):
            nothing = np.zeros(len(links.a), np.int64)
            return nothing > 0, nothing, nothing
        # Pairs with the same bytes are looked up by the first id alone.
        same = np.arange(both.a.size) * both.b.size + both.same
        place = np.searchsorted(self.codes, same)
        at = place[links.a]
        other = both.same[links.a] != links.b
        at[other] = np.searchsorted(self.codes, links.a[other] * both.b.size + links.b[other])
        at = np.minimum(at, len(self.codes) - 1)
        known = self.codes[at] == links.a * both.b.size + links.b
        return known, np.where(known, self.n[at], 0), np.where(known, self.best[at], 0)


def _sum_up(paths: tuple[str, str], shared) -> Callable[[Batches], Batches]:
    def run(batches: Batches) -> Batches:
        both = sides(*paths)
        for batch in portions(batches, "a", SLICE_BYTES):
            found = align(both, batch)
            links, rows = found.links, batch.num_rows
            _, n, best = shared.value.find(both, links)
            sums = np.zeros(rows, np.int64)
            np.add.at(sums, links.text, n)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id"),
                    batch.column("row"),
                    *map(pa.array, (*found.n, found.groups, np.bincount(links.text, minlength=rows))),
                    pa.array(np.bincount(links.text, best, rows).astype(np.int64)),
                    pa.array(sums),
                    pa.array(_digests(both, found), pa.string()),
                ],
                ["doc_id", "row", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"],
            )

    return run


def _rare(paths: tuple[str, str], shared) -> Callable[[Batches], Batches]:
    """(row, a, b, times) of the links whose pair isn't among the frequent ones."""

    def run(batches: Batches) -> Batches:
        both = sides(*paths)
        for batch in portions(batches, "a", SLICE_BYTES):
            links = align(both, batch).links
            rare = ~shared.value.find(both, links)[0]
            keys, times = np.unique(np.stack([links.text[rare], links.a[rare], links.b[rare]]), axis=1, return_counts=True)
            row = batch.column("row").to_numpy()[keys[0]]
            yield _table(row=row, a=keys[1], b=keys[2], times=times)

    return run


@dataclass
class Alignment:
    """``documents``: one row per document; ``pairs``: (a, b, n, best) for each two ids that are linked."""

    documents: DataFrame
    pairs: DataFrame


def align_tokens(documents: DataFrame, byte_path: str, piece_path: str, frequent_pairs: int = FREQUENT_PAIRS) -> Alignment:
    """Align a byte-level vocabulary (a) with a sentencepiece model (b) over ``documents`` (doc_id, text).

    The first encodes a space and the text, the second the text, to which it adds
    the space itself. ``pairs`` has how often each two ids are linked in the whole
    corpus, and whether that is the most for b, ties included. ``documents`` has
    doc_id, the numbers of tokens, groups and links, n_best (links whose pair is
    the best for b), count_sum (of the pairs' counts over all links) and a digest
    of the groups.

    A null or empty text, and one that either side cannot spell exactly, has no
    tokens: zeros and an empty digest. Repeated rows count each; other columns are
    ignored; no documents give no rows.
    """
    spark, id_kind, paths = documents.sparkSession, documents.schema["doc_id"].dataType.simpleString(), (byte_path, piece_path)
    slim = documents.select("doc_id", F.col("text").cast("string").alias("text"))
    encoded = saved(slim.mapInArrow(_encode(paths), f"doc_id {id_kind}, row long, a binary, b binary"))
    counts = encoded.select("a", "b").mapInArrow(_count(paths), "a long, b long, n long").groupBy("a", "b").agg(F.sum("n").alias("n"))
    counts = saved(counts)
    # One row per id of the second vocabulary.
    most = counts.groupBy("b").agg(F.max("n").alias("most"))
    pairs = counts.join(F.broadcast(most), "b").select("a", "b", "n", (F.col("n") == F.col("most")).alias("best"))

    frequent = pairs.orderBy(F.desc("n"), "a", "b").limit(frequent_pairs).toArrow()
    a, b, n, best = (frequent.column(c).to_numpy().astype(np.int64) for c in ("a", "b", "n", "best"))
    codes = a * piece_tokenizer(piece_path).size + b
    order = np.argsort(codes)
    shared = spark.sparkContext.broadcast(Counts(codes[order], n[order], best[order]))

    sums = "n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups_sha256 string"
    rows = encoded.mapInArrow(_sum_up(paths, shared), f"doc_id {id_kind}, row long, {sums}")
    if len(codes) == frequent_pairs:
        rare = encoded.select("row", "a", "b").mapInArrow(_rare(paths, shared), "row long, a long, b long, times long")
        more = rare.join(pairs, ["a", "b"]).groupBy("row").agg(
            F.sum(F.when(F.col("best"), F.col("times")).otherwise(0)).alias("more_best"), F.sum(F.col("times") * F.col("n")).alias("more_sum")
        )
        rows = rows.join(more, "row", "left").withColumns(
            {
                "n_best": F.col("n_best") + F.coalesce("more_best", F.lit(0)),
                "count_sum": F.col("count_sum") + F.coalesce("more_sum", F.lit(0)),
            }
        )
    return Alignment(rows.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"), pairs)
