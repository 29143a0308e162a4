"""Token alignment and packed sequences against plain versions."""

from __future__ import annotations

import hashlib
import os
from collections import Counter, defaultdict
from fractions import Fraction

import numpy as np
import pytest
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from strata.llm import alignment, packing
from tests.llm.corpus import SCHEMA, rows

FOLDER = os.environ["TOKENIZER_DIR"]
BYTES, PIECES = f"{FOLDER}/byte_bpe_50k.json", f"{FOLDER}/piece_bpe_32k.model"
# Made up: control strings, a character that stands for a space in pieces, unusual blanks and letters.
ODD = ["a<|endoftext|>b", "<s>x</s>", "▁a b", "\x00", "  two  blanks \n\n", "naïve 日本語 😀", "　", "don't 12345"]


def documents(spark, **given):
    made = rows(40, **given) + [(1000 + i, text, "b", "x", "y") for i, text in enumerate(ODD)]
    return spark.createDataFrame(made, SCHEMA).repartition(3), made


def spans(tokens):
    at = 0
    for i, token in tokens:
        yield i, at, at + len(token)
        at += len(token)


def plain_alignment(texts):
    """Groups and links of each text by comparing the byte ranges of its tokens."""
    a_model, b_model = Tokenizer.from_file(BYTES), sentencepiece.SentencePieceProcessor(model_file=PIECES)
    a_model.encode_special_tokens = True
    alphabet = [b for b in range(256) if chr(b).isprintable() and b not in (32, 0xA0, 0xAD)]
    byte = {chr(b): b for b in alphabet} | {chr(256 + i): b for i, b in enumerate(sorted(set(range(256)) - set(alphabet)))}

    def piece(i):
        text = b_model.id_to_piece(i)
        return bytes([int(text[3:5], 16)]) if b_model.is_byte(i) else text.replace("▁", " ").encode()

    for text in texts:
        a = [(i, bytes(byte[c] for c in a_model.id_to_token(i))) for i in a_model.encode(" " + text).ids] if text else []
        b = [(i, piece(i)) for i in b_model.encode(text)] if text else []
        if b"".join(t for _, t in a) != b"".join(t for _, t in b) or (text and b"".join(t for _, t in b) != (" " + text).encode()):
            a = b = []
        a, b = list(spans(a)), list(spans(b))
        ends = sorted({e for *_, e in a} & {e for *_, e in b})
        groups, start = [], 0
        for end in ends:
            groups.append([",".join(str(i) for i, s, e in side if start <= s and e <= end) for side in (a, b)])
            start = end
        links = [(i, j) for i, s, e in a for j, t, f in b if s < f and t < e]
        yield len(a), len(b), groups, links


@pytest.mark.parametrize("frequent", [alignment.FREQUENT_PAIRS, 50, 1])
def test_alignment_equals_comparing_all_byte_ranges(spark, frequent):
    made = [r for r in documents(spark)[1] if len(r[1] or "") < 5000]  # comparing all pairs takes too long for others
    df = spark.createDataFrame(made, SCHEMA).repartition(3)
    found = list(plain_alignment([r[1] for r in made]))
    counts = Counter(link for *_, links in found for link in links)
    highest = defaultdict(int)
    for (_, b), n in counts.items():
        highest[b] = max(highest[b], n)
    want = Counter()
    for (doc_id, *_), (n_a, n_b, groups, links) in zip(made, found, strict=True):
        digest = hashlib.sha256(";".join("|".join(g) for g in groups).encode()).hexdigest() if groups else ""
        best = sum(counts[link] == highest[link[1]] for link in links)
        want[(doc_id, n_a, n_b, len(groups), len(links), best, sum(counts[link] for link in links), digest)] += 1
    got = alignment.align_tokens(df, BYTES, PIECES, frequent)
    assert Counter(map(tuple, got.documents.collect())) == want
    assert {(r.a, r.b): (r.n, r.best) for r in got.pairs.collect()} == {p: (n, n == highest[p[1]]) for p, n in counts.items()}


def test_alignment_of_no_documents(spark):
    got = alignment.align_tokens(spark.createDataFrame([], SCHEMA), BYTES, PIECES)
    assert got.documents.count() == got.pairs.count() == 0


def ids_of(text):
    """Ids by the tokenizers library, and the end token."""
    return [*Tokenizer.from_file(BYTES).encode(text or "", add_special_tokens=False).ids, 0]


def test_every_token_is_packed_once_and_reads_back(spark):
    df, made = documents(spark)
    pieces = packing.pack(df, BYTES).cache()
    texts = defaultdict(list)
    for r in sorted(pieces.collect(), key=lambda r: (r.doc_id is None, r.doc_id, r.start)):
        texts[r.doc_id].append(r)
    want = defaultdict(list)
    for doc_id, text, *_ in made:
        want[doc_id].append(ids_of(text))
    for doc_id, copies in want.items():
        got = sorted(i for r in texts[doc_id] for i in np.frombuffer(r.tokens, "<u4").tolist())
        assert got == sorted(i for c in copies for i in c)
        if len(copies) == 1:
            joined = np.frombuffer(b"".join(r.tokens for r in texts[doc_id]), "<u4").tolist()
            assert joined == copies[0] and {r.doc_tokens for r in texts[doc_id]} == {len(joined)}
    filled = [len(r.tokens) // 4 for r in packing.sequences(pieces).orderBy("sequence_id").collect()]
    assert set(filled[:-1]) == {packing.SEQUENCE} and sum(filled) == sum(len(c) for cs in want.values() for c in cs)
    ends = defaultdict(int)
    for r in pieces.orderBy("sequence_id", "offset").collect():
        assert r.offset == ends[r.sequence_id]
        ends[r.sequence_id] += r.length
    pieces.unpersist()


def round_robin(sizes, shares, chunk):
    """Serve the queue whose next chunk is due first, one chunk after another."""
    taken, order = [0] * len(sizes), []
    while any(t * chunk < size for t, size in zip(taken, sizes, strict=True)):
        open_ = [i for i, size in enumerate(sizes) if taken[i] * chunk < size]
        served = min(open_, key=lambda i: (Fraction(2 * taken[i] + 1, shares[i]), i))
        order.append((served, taken[served]))
        taken[served] += 1
    return order


@pytest.mark.parametrize("sizes,shares", [([1000, 37, 5, 400], [70, 3, 1, 26]), ([64, 64, 64], [1, 1, 1]), ([9], [4]), ([300, 300], [90, 10])])
def test_places_follow_a_plain_round_robin(sizes, shares):
    at, want = 0, {}
    for queue, chunk in round_robin(sizes, shares, 8):
        want[queue, chunk] = at
        at += min(8, sizes[queue] - 8 * chunk)
    queue, chunk = (np.array(x) for x in zip(*want, strict=True))
    got = packing.chunk_places(queue, chunk, np.array(shares), np.array(sizes), 8)
    assert got.tolist() == list(want.values())


def test_sequences_hold_all_sources_in_proportion(spark):
    df, _ = documents(spark, seed=4)
    texts = df.where("text IS NOT NULL").withColumn("text", F.repeat("text", 3))
    pieces = packing.pack(texts, BYTES, length=512, chunk=32).collect()
    total, inside = Counter(), defaultdict(Counter)
    for r in pieces:
        total[r.source] += r.length
        inside[r.sequence_id][r.source] += r.length
    share = {s: n / sum(total.values()) for s, n in total.items()}
    for i in sorted(inside)[:-1]:
        for source, part in share.items():
            assert abs(inside[i][source] - 512 * part) <= 2 * 32 * len(share)


def test_targets_and_odd_tables(spark):
    df = spark.createDataFrame([(i, "word " * 500, "ab"[i % 2], None, None) for i in range(20)], SCHEMA)
    pieces = packing.pack(df, BYTES, targets={"a": 3, "b": 1}).collect()
    first = Counter()
    for r in pieces:
        first[r.source] += r.length if r.sequence_id < 4 else 0
    assert first["a"] == 3 * first["b"]
    assert packing.pack(df.limit(0), BYTES).count() == 0
    assert [(r.length, r.offset) for r in packing.pack(spark.createDataFrame([(1, None, None, "", "")], SCHEMA), BYTES).collect()] == [(1, 0)]
