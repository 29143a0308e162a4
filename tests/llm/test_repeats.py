"""Repeated passages, repeated lines and benchmark passages, against plain loops over small corpora."""

from __future__ import annotations

import re
from collections import Counter

import pytest

from strata.llm import decontaminate, lines, substrings
from tests.llm.corpus import SCHEMA, rows

LAST = (1 << 63) - 1


def key(doc_id):
    return LAST if doc_id is None else doc_id


def spaced(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


@pytest.mark.parametrize("seed", [1, 2, 3])
@pytest.mark.parametrize("range_bytes", [2_000, 8 << 20])
def test_passages_that_start_in_an_earlier_document_go(spark, seed, range_bytes):
    data = rows(seed=seed, vocabulary=60)
    first = {}
    for doc_id, text, *_ in data:
        words = spaced(text)
        for i in range(len(words) - 12):
            window = tuple(words[i : i + 13])
            first[window] = min(first.get(window, LAST), key(doc_id))
    want = Counter()
    for doc_id, text, *_ in data:
        words = spaced(text)
        gone = set()
        for i in range(len(words) - 12):
            if first[tuple(words[i : i + 13])] < key(doc_id):
                gone.update(range(i, i + 13))
        want[doc_id, len(words), len(gone), " ".join(w for i, w in enumerate(words) if i not in gone)] += 1
    got = substrings.remove_repeats(spark.createDataFrame(data, SCHEMA), range_bytes=range_bytes).collect()
    assert Counter(tuple(r) for r in got) == want
    assert sum(n * k[2] for k, n in want.items()) > 100


def test_no_documents(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert substrings.remove_repeats(empty).count() == 0
    assert lines.line_counts(empty).count() == 0


def alphanumeric(text):
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)


def test_benchmark_passages_are_found(spark):
    data = rows(seed=5, vocabulary=40)
    texts = [r[1] for r in data if r[1]]
    items = [(i, " ".join(alphanumeric(t)[2:30])) for i, t in enumerate(texts[:12])]
    items += [(100, "w7 w8"), (101, "one"), (102, None), (103, "..."), (104, "not in there at all"), (10, texts[0]), (None, texts[1])]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    windows = []
    for item, text in items:
        words = alphanumeric(text)
        width = min(10, len(words))
        windows += [(item, words[i : i + width]) for i in range(len(words) - width + 1)] if words else []
    want = Counter()
    for doc_id, text, *_ in data:
        words, hit, found = alphanumeric(text), set(), set()
        for item, window in windows:
            for i in range(len(words) - len(window) + 1):
                if words[i : i + len(window)] == window:
                    hit.update(range(i, i + len(window)))
                    found.add(item)
        want[doc_id, len(words), len(hit), tuple(sorted(i for i in found if i is not None))] += 1
    df = spark.createDataFrame(data, SCHEMA)
    for block_bytes in (16 << 20, 500):
        found = decontaminate.find_passages(df, benchmark, block_bytes=block_bytes)
        assert found.columns == [*df.columns, "found"]
        got = found.select("doc_id", "found.n_words", "found.n_hit", "found.items").collect()
        assert Counter((r.doc_id, r.n_words, r.n_hit, tuple(r["items"])) for r in got) == want
    kept = decontaminate.remove_contaminated(df, benchmark)
    assert kept.columns == df.columns
    assert kept.count() == sum(n for k, n in want.items() if not k[2])
    assert decontaminate.remove_contaminated(df, benchmark.where("false")).count() == len(data)


@pytest.mark.parametrize("block_bytes", [16 << 20, 60])
def test_longest_match_and_its_place(spark, block_bytes):
    item = " ".join(f"b{i}" for i in range(30))
    text = "x y " + " ".join(f"B{i}" for i in range(4, 21)) + " z " + " ".join(f"b{i}" for i in range(12))
    df = spark.createDataFrame([(1, text)], "doc_id long, text string")
    items = [(9, item), (8, "nothing like it"), (7, item[: item.index("b15")])]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    found = decontaminate.find_passages(df, benchmark, block_bytes=block_bytes).first().found
    assert (found.longest, found.longest_start, found.longest_item, found.n_hit) == (17, 2, 9, 29)


def near(a, b):
    """Whether one word replaced, added or left out turns a into b."""
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) <= 1
    if len(a) > len(b):
        a, b = b, a
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def test_lines_near_an_earlier_one_go(spark):
    base = "the quick brown fox jumps over the lazy dog and runs far away".split()
    texts = [
        " ".join(base) + "\nshort line\n\n",
        "short line\n" + " ".join(["a", *base[1:]]),
        " ".join(base[:-1]) + "\n" + " ".join([*base, "x"]),
        " ".join(base[:5] + base[6:]) + "\nshort word",
        " ".join(base[:5] + ["new"] + base[5:]) + "\n" + " ".join(base[::-1]),
        " ".join(base[:5] + ["new", "newer"] + base[5:]),
        " ".join(["b", "c", *base[2:]]),
        None,
        "",
        " ".join(base[:9]) + "\n" + " ".join(base[:10]) + "\n" + " ".join(base[1:10]),
        "five words in a line\nfour words a line",
        "five words on a line\nfour words the line\nfive words in a longer line",
    ]
    data = [(i, t) for i, t in enumerate(texts)] + [(None, texts[0]), (3, texts[3])]
    placed = [(key(d), n, x.strip().split(" ")) for d, t in data for n, x in enumerate((t or "").split("\n"))]
    want = Counter()
    for doc_id, text in data:
        gone = []
        for n, line in enumerate((text or "").split("\n")):
            words = line.strip().split(" ")
            for d, m, other in placed:
                long = len(words) >= 5 and len(other) >= 5
                if line.strip() and (d, m) < (key(doc_id), n) and (words == other or long and near(words, other)):
                    gone.append(n)
                    break
        want[doc_id, 0 if text is None else len(text.split("\n")), tuple(gone)] += 1
    df = spark.createDataFrame([(*r, "z") for r in data], "doc_id long, text string, line string")
    got = lines.line_counts(df).collect()
    assert Counter((r.doc_id, r.n_lines, tuple(r.removed)) for r in got) == want


@pytest.mark.parametrize("shared", [9, None])
def test_lines_of_documents_that_share_an_id_are_all_checked(spark, shared):
    texts = [" ".join(f"w{i}x{k}" for k in range(12)) for i in range(6)]
    near = [t.replace("x7", "changed") for t in texts]
    df = spark.createDataFrame([*enumerate(texts), *((shared, t) for t in near)], "doc_id long, text string")
    assert [tuple(r) for r in lines.repeated_lines(df).collect()] == [(shared or LAST, 0)] * len(near)
