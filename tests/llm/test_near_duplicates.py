"""SimHash and embedding groups equal those of comparing all pairs."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from strata.llm import embeddings, simhash
from strata.operators.components import connected_components
from tests.llm.corpus import SCHEMA, rows


def groups(n, linked):
    """Smallest member reachable from each of n points."""
    root = list(range(n))

    def top(i):
        while root[i] != i:
            i = root[i]
        return i

    for i in range(n):
        for j in range(i):
            if linked(i, j):
                a, b = top(i), top(j)
                root[max(a, b)] = min(a, b)
    return [top(i) for i in range(n)]


def plain_fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


@pytest.mark.parametrize("seed", [1, 2])
def test_simhash_groups(spark, seed):
    data = rows(seed=seed)
    got = simhash.group_near_duplicates(spark.createDataFrame(data, SCHEMA)).collect()
    prints = [plain_fingerprint(r[1]) for r in data]
    root = groups(len(data), lambda i, j: (prints[i] ^ prints[j]).bit_count() <= 3)
    first = {}
    for i, r in enumerate(data):
        if r[0] is not None:
            first[root[i]] = min(first.get(root[i], r[0]), r[0])
    want = Counter((r[0], prints[i], first.get(root[i])) for i, r in enumerate(data))
    assert Counter((r.doc_id, r.fingerprint % (1 << 64), r.component_id) for r in got) == want


def test_close_fingerprints_always_meet(spark):
    rng = random.Random(3)
    pairs = []
    for _ in range(300):
        a = rng.getrandbits(64)
        b = a
        for bit in rng.sample(range(64), rng.randrange(1, 6)):
            b ^= 1 << bit
        pairs.append((a, b))
    signed = [(x - (1 << 64) if x >> 63 else x,) for p in pairs for x in p]
    links = simhash.similar_fingerprints(spark.createDataFrame(signed, "fingerprint long")).collect()
    found = {frozenset((r.a % (1 << 64), r.b % (1 << 64))) for r in links}
    assert found == {frozenset(p) for p in pairs if (p[0] ^ p[1]).bit_count() <= 3}


def test_one_document_of_each_group_stays(spark):
    data = rows()
    df = spark.createDataFrame(data, SCHEMA)
    kept = simhash.keep_one_of_each(df)
    assert kept.columns == df.columns
    n = simhash.group_near_duplicates(df).select("component").distinct().count()
    assert kept.count() == n
    assert simhash.group_near_duplicates(kept).select("component").distinct().count() == n


def test_components_of_chains_and_hubs(spark):
    links = [(i, i + 1) for i in range(100)] + [(500, i) for i in range(501, 560)] + [(7, 7), (900, 800), (800, 900)]
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    want = dict.fromkeys(range(101), 0) | dict.fromkeys(range(500, 560), 500) | {800: 800, 900: 800}
    assert got == want
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_embedding_links(spark):
    rng = random.Random(4)
    data = []
    for group in range(40):
        base = [rng.gauss(0, 1) for _ in range(64)]
        for _ in range(rng.choice([1, 1, 3, 8])):
            noise = rng.choice([0.0, 0.1, 0.25, 0.3])
            data.append(([x + noise * rng.gauss(0, 1) for x in base], group % 3))
    odd = [(None, 1), ([0.0] * 64, 1), ([math.nan] * 64, 1), ([None] + [1.0] * 63, 1), ([math.inf] * 64, 1), ([], 1)]
    data += [(data[0][0], data[0][1]), (data[0][0], None), (data[0][0], data[0][1] + 1), ([2 * x for x in data[0][0]], data[0][1])]
    data += odd
    df = spark.createDataFrame([(i, v, lab) for i, (v, lab) in enumerate(data)], "vec_id long, embedding array<double>, label int")

    def cosine(i, j):
        (a, x), (b, y) = data[i], data[j]
        if x is None or x != y or not a or not b or None in a or None in b:
            return 0
        norm = math.sqrt(sum(u * u for u in a) * sum(u * u for u in b))
        return sum(u * v for u, v in zip(a, b, strict=True)) / norm if norm and math.isfinite(norm) else 0

    n = len(data)
    linked = [[i != j and cosine(i, j) >= 0.93 for j in range(n)] for i in range(n)]
    root = groups(n, lambda i, j: linked[i][j])
    got = {r.vec_id: (r.n_links, r.component_id, r.kept) for r in embeddings.link_similar(df).collect()}
    assert got == {i: (sum(linked[i]), root[i], root[i] == i) for i in range(n)}
    assert embeddings.link_similar(df.where("false")).count() == 0


def test_directions_reach_the_wanted_recall():
    cut = embeddings.cut_for(10_000)
    n = embeddings.directions_for(cut, 0.93, 0.999, 2)
    p = embeddings.collision_chance(cut, 0.93)
    missed = (1 - p) ** n + n * p * (1 - p) ** (n - 1)
    assert 0.0005 < missed <= 0.001
    assert embeddings.collision_chance(cut, 0.0) < p / 20


def test_empty_table(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert simhash.group_near_duplicates(empty).count() == 0
    assert simhash.keep_one_of_each(empty).agg(F.count("*")).first()[0] == 0


def test_close_vectors_that_meet_once_are_linked(spark, monkeypatch):
    monkeypatch.setattr(embeddings, "directions_for", lambda *_: 12)
    rng = np.random.default_rng(3)
    x = rng.standard_normal((80, 8))
    x = np.concatenate([x, x + 0.05 * rng.standard_normal(x.shape)])
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    inside = (unit @ embeddings._directions(12, 8) >= embeddings.cut_for(len(x))).astype(int)
    meetings = (inside @ inside.T) * (unit @ unit.T >= embeddings.COSINE) * (1 - np.eye(len(x), dtype=int))
    assert (meetings == 1).any()
    df = spark.createDataFrame([(i, v.tolist(), 1) for i, v in enumerate(x)], "vec_id long, embedding array<double>, label int")
    got = {r.vec_id: r.n_links for r in embeddings.link_similar(df).collect()}
    assert got == dict(enumerate((meetings > 0).sum(axis=1).tolist()))
