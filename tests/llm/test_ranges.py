"""Ranges of a key follow its order, hold nearly equal sizes, and are cut again where overfull."""

from __future__ import annotations

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from strata.llm import ranges, sharding, substrings
from tests.llm.corpus import SCHEMA, rows


@pytest.mark.parametrize("coarse_ranges", [1, 4, 1000])
def test_ranges_hold_their_share(spark, coarse_ranges):
    rng = random.Random(2)
    made = [(rng.randrange(100_000), rng.choice([0, 1, 5, 40])) for _ in range(20_000)] + [(7, 1)] * 50 + [(500, 3000)]
    keys = spark.createDataFrame(made, "at long, size long")
    total = sum(size for _, size in made)
    add = ranges.range_numbers(keys, total, 4000, 8000, coarse_ranges=coarse_ranges)
    found = sorted((r.at, r.range, r.size) for r in add(keys).collect())
    assert [(at, size) for at, _, size in found] == sorted(made)
    assert all(a[1] <= b[1] and (a[0] != b[0] or a[1] == b[1]) for a, b in zip(found, found[1:]))
    held = Counter()
    for _, number, size in found:
        held[number] += size
    assert 0.7 * total / 4000 < len(held) < 1.4 * total / 4000
    assert max(held.values()) < 12_000


def test_results_do_not_depend_on_the_size_of_ranges(spark):
    df = spark.createDataFrame(rows(150, seed=8), SCHEMA)
    text = F.col("text")

    def shards(**size):
        placed = sharding.shard(df, sharding.stored_bytes(text), sharding.text_key(text), shards=5, **size)
        return Counter(placed.select("doc_id", "text", "place.shard", "place.slot").collect())

    def passages(**size):
        return Counter(substrings.remove_repeats(df, **size).collect())

    assert shards(range_bytes=2000) == shards()
    assert passages(range_bytes=3000) == passages()
