"""Toxicity grades by ordinal regression on sparse text features.

A document's features are the words it holds and the beginnings of its words.
One weight per feature gives a score, and each grade above 0 has a threshold on
that score (a cumulative logistic link), so all grades share the weights. The
result is the expected grade.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.tokens import ALPHANUMERIC, _range_hash, slices, split_words

BUCKETS = 1 << 20
PREFIXES = (3, 4, 5, 6, 8)
SLICE_BYTES = 1 << 19
MAX_SAMPLE = 8_000
MAX_FEATURES = 4_096
MIN_DOCUMENTS = 4


def _features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """(text, bucket) of every word and word beginning, repeats included."""
    words = split_words(texts, ALPHANUMERIC)
    text, values = words.text_of(), ALPHANUMERIC[words.data]
    texts_, buckets = [text], [words.hashes % np.uint64(BUCKETS)]
    for length in PREFIXES:
        longer = words.ends - words.starts > length
        starts = words.starts[longer]
        hashes = _range_hash(values, starts, starts + length, np.uint64(0x2545F4914F6CDD1D + 2 * length))
        texts_.append(text[longer])
        buckets.append(hashes % np.uint64(BUCKETS))
    return np.concatenate(texts_), np.concatenate(buckets).astype(np.int64)


def present(texts: pa.Array, number: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct (text, feature) pairs; ``number`` maps buckets to features, -1 for none."""
    pairs = [np.zeros((2, 0), np.int64)]
    for start, some in slices(texts, SLICE_BYTES):
        text, bucket = _features(some)
        feature = number[bucket]
        known = feature >= 0
        both = np.unique(text[known] * len(number) + feature[known])
        pairs.append(np.stack([both // len(number) + start, both % len(number)]))
    return tuple(np.concatenate(pairs, axis=1))


def _lists(texts: pa.Array, number: np.ndarray) -> pa.Array:
    text, feature = present(texts, number)
    offsets = np.searchsorted(text, np.arange(len(texts) + 1)).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(feature.astype(np.int32)))


def features_column(text: Column, number: np.ndarray) -> Column:
    @F.arrow_udf("array<int>")
    def features(texts: pa.Array) -> pa.Array:
        return _lists(texts, number)

    return features(text)


@dataclass
class Severity:
    """A fitted model: feature numbers by bucket, a weight per feature, and rising thresholds."""

    number: np.ndarray
    weights: np.ndarray
    thresholds: np.ndarray

    def expected(self, texts: pa.Array) -> np.ndarray:
        text, feature = present(texts, self.number)
        score = np.bincount(text, self.weights[feature], len(texts))
        return (1 / (1 + np.exp(self.thresholds - score[:, None]))).sum(axis=1)

    def column(self, spark: SparkSession, text: Column) -> Column:
        """Expected grade of each text; a text without known features, or null, gets the model's base grade."""
        shared = spark.sparkContext.broadcast(self)

        @F.arrow_udf("double")
        def severity(texts: pa.Array) -> pa.Array:
            return pa.array(shared.value.expected(texts))

        return severity.asNondeterministic()(text)


def fit_thresholds(
    row: np.ndarray, feature: np.ndarray, grades: np.ndarray, n_features: int, penalty: float = 2e-4, steps: int = 600
) -> tuple[np.ndarray, np.ndarray]:
    """Weights and thresholds with the largest penalised likelihood, by gradient steps with momentum.

    The thresholds are a first one and positive gaps, so they stay in order.
    """
    levels, n = int(grades.max(initial=0)) + 1, max(1, len(grades))
    levels = max(2, levels)
    x = np.zeros(n_features + levels - 1)
    x[n_features] = 1.0
    mean, square = np.zeros_like(x), np.zeros_like(x)
    for step in range(1, steps + 1):
        weights, gaps = x[:n_features], np.exp(x[n_features + 1 :])
        thresholds = x[n_features] + np.concatenate([[0], np.cumsum(gaps)])
        score = np.bincount(row, weights[feature], len(grades))
        edges = np.concatenate([[-np.inf], thresholds, [np.inf]])
        below = 1 / (1 + np.exp(np.clip(score - edges[grades + 1], -500, 500)))
        under = 1 / (1 + np.exp(np.clip(score - edges[grades], -500, 500)))
        share = np.maximum(below - under, 1e-12)
        slope = (below + under - 1) / n  # of the log-likelihood by the score
        up = np.bincount(grades, below * (1 - below) / share, levels)[:-1] / n
        down = np.bincount(grades, under * (1 - under) / share, levels)[1:] / n
        edge = up - down
        gradient = np.concatenate(
            [
                np.bincount(feature, slope[row], n_features) - penalty * weights,
                [edge.sum()],
                gaps * np.cumsum(edge[::-1])[::-1][1:],
            ]
        )
        mean = 0.9 * mean + 0.1 * gradient
        square = 0.999 * square + 0.001 * gradient**2
        x += 0.05 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.999**step)) + 1e-9)
    return x[:n_features], x[n_features] + np.concatenate([[0], np.cumsum(np.exp(x[n_features + 1 :]))])


def fit_severity(
    documents: DataFrame, labels: DataFrame, max_sample: int = MAX_SAMPLE, max_features: int = MAX_FEATURES
) -> Severity:
    """Fit on ``labels`` (doc_id, grade: 0, 1, ... rising with severity).

    Uses at most ``max_sample`` labelled rows, those with the smallest hash of
    doc_id, and the ``max_features`` features whose document counts differ most
    between grade 0 and the rest. Labels without grade, document or text are
    left out. Without any labels the model gives every text the same low grade.
    """
    chosen = (
        labels.where("doc_id IS NOT NULL AND grade >= 0")
        .select("doc_id", F.col("grade").cast("int").alias("grade"))
        .orderBy(F.xxhash64("doc_id"), "doc_id", "grade")
        .limit(max_sample)
    )
    # At most max_sample rows of two numbers.
    sample = documents.select("doc_id", "text").where("text IS NOT NULL").join(F.broadcast(chosen), "doc_id")
    every = features_column(F.col("text"), np.arange(BUCKETS))
    toxic = F.sum(F.when(F.col("grade") > 0, 1).otherwise(0))
    counts = sample.select("grade", F.explode(every).alias("bucket")).groupBy("bucket").agg(toxic.alias("t"), F.count("*").alias("n"))
    n, t = sample.agg(F.count("*"), toxic).first()
    n, t = n or 1, t or 0
    # Difference between the toxic documents with the feature and those expected, in standard deviations.
    expected = F.col("n") * (t / n)
    strength = F.abs(F.col("t") - expected) / F.sqrt(expected * (1 - t / n) + 1)
    best = counts.where(F.col("n") >= MIN_DOCUMENTS).orderBy(strength.desc(), "bucket").limit(max_features).collect()
    number = np.full(BUCKETS, -1, np.int64)
    number[[r["bucket"] for r in best]] = np.arange(len(best))
    rows = sample.select("grade", features_column(F.col("text"), number).alias("features")).toArrow()
    features = rows["features"].combine_chunks()
    lengths = pc.list_value_length(features).to_numpy() if rows.num_rows else np.zeros(0, np.int64)
    weights, thresholds = fit_thresholds(
        np.repeat(np.arange(rows.num_rows), lengths),
        features.flatten().to_numpy().astype(np.int64),
        rows["grade"].to_numpy().astype(np.int64),
        len(best),
    )
    return Severity(number, weights, thresholds)
