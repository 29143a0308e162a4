"""What workers keep between batches, and a bit map that loses no row."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from strata.llm import lines, tokens


def test_workers_keep_small_tables_after_long_texts():
    long = pa.array(["word " * 200_000, "x" * (2 * tokens.BLOCK), "one two"])
    words = tokens.split_words(long, tokens.SPACED)
    words.ngrams(5)
    assert sum(t.nbytes for pair in tokens._powers.values() for t in pair) <= len(tokens._powers) * 17 * (tokens.BLOCK + 1)
    short = tokens.split_words(pa.array(["word one two"]), tokens.SPACED).hashes
    assert words.hashes[0] == short[0] and (words.hashes[-2:] == short[1:]).all()


def test_hashes_do_not_depend_on_where_blocks_are_cut(monkeypatch):
    text = pa.array([" ".join(f"w{i % 50}" for i in range(3000)), None, "é", "w1 w2 w3"])
    whole = tokens.split_words(text, tokens.SPACED)
    want = whole.hashes, whole.ngrams(3)
    monkeypatch.setattr(tokens, "BLOCK", 64)
    tokens._powers.clear()
    cut = tokens.split_words(text, tokens.SPACED)
    tokens_again = cut.hashes, cut.ngrams(3)
    tokens._powers.clear()
    assert all(np.array_equal(a, b) for a, b in zip(want, tokens_again, strict=True))


def test_bit_map_keeps_every_chosen_line(spark):
    all_lines = spark.range(5000).select("id", F.xxhash64("id").alias("hash"))
    chosen = all_lines.where("id % 7 = 0")
    kept = {r.id for r in lines.possibly_among(all_lines, chosen).collect()}
    assert {i for i in range(5000) if i % 7 == 0} <= kept and len(kept) < 800
    assert lines.possibly_among(all_lines, chosen).columns == ["id", "hash"]
