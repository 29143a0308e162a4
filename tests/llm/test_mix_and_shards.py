"""Source weights, training order and shards on small corpora."""

from __future__ import annotations

from collections import Counter, defaultdict
from itertools import groupby

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from strata.llm import mixing, sharding
from tests.llm.corpus import SCHEMA, rows


def water_filling(sizes, weights, most=3):
    """Share the sum of sizes by weight, again and again, until no source is above its limit."""
    full, open_ = {}, set(sizes)
    while True:
        rest = sum(sizes.values()) - sum(full.values())
        share = {s: rest * weights[s] / sum(weights[t] for t in open_) for s in open_}
        over = {s for s in open_ if share[s] > most * sizes[s]}
        if not over:
            return full | share
        full |= {s: most * sizes[s] for s in over}
        open_ -= over


def test_targets(spark):
    sizes = {"a": 10, "B": 1000, "é": 3000, "z": 40, None: 500, "q": 0}
    order = sorted((s for s in sizes if s), key=lambda s: s.encode()) + [None]
    weights = {s: (5, 2, 1)[i % 3] for i, s in enumerate(order)}
    got = mixing.targets(spark.createDataFrame(list(sizes.items()), "source string, source_size long")).collect()
    assert {r.source: r.target for r in got} == pytest.approx(water_filling(sizes, weights))


@pytest.mark.parametrize("seed", [1, 2])
def test_mix_meets_its_targets(spark, seed):
    df = spark.createDataFrame(rows(200, seed=seed), SCHEMA)
    mixed = mixing.mix(df, mixing.words(F.col("text")))
    assert mixed.columns == [*df.columns, "mix"]
    found = mixed.select("source", "mix.*").collect()
    assert len(found) == df.count()
    taken, target, largest = Counter(), {}, Counter()
    for r in found:
        assert r.copies <= 3 and len(r.times) == r.copies
        assert all(0 <= t <= 1 for t in r.times) and list(r.times) == sorted(r.times)
        taken[r.source] += r["size"] * r.copies
        target[r.source] = r.target
        largest[r.source] = max(largest[r.source], r["size"])
    for source, wanted in target.items():
        assert abs(taken[source] - wanted) <= largest[source] / 2 + 1
    again = mixing.mix(df.repartition(5), mixing.words(F.col("text"))).select("source", "mix.*")
    assert Counter(map(str, again.collect())) == Counter(map(str, found))
    order = mixing.training_order(mixed)
    assert order.columns == df.columns
    assert order.count() == sum(r.copies for r in found)


def test_schedule_is_inverted(spark):
    schedule = (0.0, 4.0, 2.0, 2.0)
    shares = spark.range(101).select((F.col("id") / 100).alias("share"))
    times = [r[0] for r in shares.select(mixing._time_at(F.col("share"), schedule)).collect()]

    def used(time):
        steps = 3000
        total = 0.0
        for i in range(int(time * steps)):
            piece, inside = divmod(i / steps * 3, 1)
            a, b = schedule[int(piece)], schedule[int(piece) + 1]
            total += (a + inside * (b - a)) / steps
        return total / (7 / 3)

    assert [used(t) for t in times] == pytest.approx([i / 100 for i in range(101)], abs=0.003)


def test_empty_mix_and_shards(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert mixing.mix(empty, mixing.words(F.col("text"))).count() == 0
    assert sharding.shard(empty, sharding.stored_bytes(F.col("text")), sharding.text_key(F.col("text"))).count() == 0


@pytest.mark.parametrize("copies", [0, 400])
def test_shards_share_the_bytes(spark, copies):
    data = rows(400, seed=3) + [(1000 + i, "one text with very many copies", None, "a", "b") for i in range(copies)]
    df = spark.createDataFrame(data, SCHEMA)
    text = F.col("text")
    placed = sharding.shard(df, sharding.stored_bytes(text), sharding.text_key(text), shards=5)
    assert placed.columns == [*df.columns, "place"]
    found = placed.select("text", "place.*").collect()
    assert Counter(r.text for r in found) == Counter(r[1] for r in data)
    size, slots = Counter(), defaultdict(list)
    for r in found:
        assert r["size"] == len((r.text or "").encode()) + 1
        size[r.shard] += r["size"]
        slots[r.shard].append(r.slot)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    largest = max(r["size"] for r in found)
    assert all(abs(size[s] - sum(size.values()) / 5) <= largest for s in range(5))


def test_equal_keys_stay_together_beside_a_very_common_one(spark):
    texts = ["a common text"] * 400 + [f"text {i % 150}" for i in range(600)]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    text = F.col("text")
    placed = sharding.shard(df, sharding.stored_bytes(text), sharding.text_key(text), shards=5)
    found = [r.text for r in placed.orderBy("place.shard", "place.slot").collect()]
    assert len(found) == len(texts)
    assert len(list(groupby(found))) == len(set(texts))


def test_shards_follow_the_training_order(spark):
    df = spark.createDataFrame(rows(300, seed=4), SCHEMA)
    mixed = corpus_pipeline.mix_sources(spark, df, "")
    placed = corpus_pipeline.cut_shards(spark, mixed, "")
    assert placed.columns == [*df.columns, "shard", "slot"]
    due = mixing.mix(df, mixing.words(F.col("text"))).select("doc_id", "text", F.explode("mix.times").alias("time"))
    wanted = [(r.doc_id, r.text) for r in due.orderBy("time", "doc_id").collect()]
    assert [(r.doc_id, r.text) for r in placed.orderBy("shard", "slot").collect()] == wanted


def test_last_stages_keep_columns_with_clashing_names(spark):
    made = [(i, f"text {i}", "ab"[i % 2], i, i, i, i, i) for i in range(30)]
    names = "mix int, place int, shard int, slot int, row int"
    df = spark.createDataFrame(made, f"doc_id long, text string, source string, {names}")
    placed = corpus_pipeline.cut_shards(spark, corpus_pipeline.mix_sources(spark, df, ""), "")
    assert placed.columns == [*df.columns, "shard_", "slot_"]
    assert all(r.doc_id == r.mix == r.place == r.shard == r.slot == r.row for r in placed.collect())
    with pytest.raises(ValueError, match="already"):
        corpus_pipeline.mix_sources(spark, df.withColumn(corpus_pipeline.DUE, F.lit(1)), "")
