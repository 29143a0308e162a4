"""K-means on integer vectors, with exact distances found coefficient by coefficient.

A Walsh-Hadamard transform turns vectors and centroids into sums over ever finer
patterns of signs. It multiplies all squared distances by the same number, so
differences of coefficients add up to the distance. The nearest centroid is found
from the coarse coefficients to the fine ones: a centroid is given up as soon as
its sum so far exceeds the whole distance of another.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.operators.components import saved

DIMENSIONS = 64
SCALE = 256
CLUSTERS = 40
ROUNDS = 5
#: Coefficients that are added at a time.
STEPS = (4, 4, 8, 16, 32)
#: Largest absolute component for which the sums below stay within 64 bits.
LARGEST = 1 << 24
BATCH = 4_096


def _hadamard(n: int) -> np.ndarray:
    """The Walsh-Hadamard matrix, one pattern a column, those with fewest changes of sign first."""
    signs = np.ones((1, 1), np.int64)
    while len(signs) < n:
        signs = np.block([[signs, signs], [signs, -signs]])
    changes = (signs[:, 1:] != signs[:, :-1]).sum(axis=1)
    return signs[np.argsort(changes)].T


HADAMARD = _hadamard(DIMENSIONS)


def transform(vectors: np.ndarray) -> np.ndarray:
    """Coefficients of each row, from coarse to fine; exact, as all sums are whole numbers below 2**53."""
    return (vectors.astype(np.float64) @ HADAMARD).astype(np.int64)


def nearest(vectors: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number and squared distance of each vector's nearest centroid; of equal ones the smallest number.

    Both arrays hold whole numbers, one vector a row.
    """
    x, c = transform(vectors), transform(centroids)
    stops = np.cumsum(STEPS)
    rows = np.arange(len(x))
    coarse = sum((x[:, [j]] - c[:, j]) ** 2 for j in range(STEPS[0]))
    guess = coarse.argmin(axis=1)
    bound = ((x - c[guess]) ** 2).sum(axis=1)
    row, centroid = np.nonzero(coarse <= bound[:, None])
    so_far = coarse[row, centroid]
    for start, stop in zip(stops[:-1], stops[1:], strict=True):
        so_far = so_far + ((x[row, start:stop] - c[centroid, start:stop]) ** 2).sum(axis=1)
        left = so_far <= bound[row]
        row, centroid, so_far = row[left], centroid[left], so_far[left]
    # Rows are in order, and the centroids of each row too.
    begins = np.searchsorted(row, rows)
    best = np.minimum.reduceat(so_far, begins) if len(row) else so_far
    hit = np.flatnonzero(so_far == best[row])
    first = hit[np.searchsorted(row[hit], rows)]
    return centroid[first], best // DIMENSIONS


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.int64).reshape(-1, DIMENSIONS)


Batches = Iterator[pa.RecordBatch]


def _sums(centroids: np.ndarray) -> Callable[[Batches], Batches]:
    """Size and sums of each cluster over the vectors of a task."""

    def run(batches: Batches) -> Batches:
        count, total = np.zeros(len(centroids), np.int64), np.zeros(centroids.shape, np.int64)
        for batch in batches:
            for at in range(0, batch.num_rows, BATCH):
                vectors = _matrix(batch.column("vector").slice(at, BATCH))
                cluster, _ = nearest(vectors, centroids)
                count += np.bincount(cluster, minlength=len(count))
                np.add.at(total, cluster, vectors)
        some = np.flatnonzero(count)
        offsets = pa.array(np.arange(len(some) + 1, dtype=np.int32) * DIMENSIONS)
        totals = pa.ListArray.from_arrays(offsets, pa.array(total[some].ravel()))
        yield pa.RecordBatch.from_arrays([pa.array(some.astype(np.int32)), pa.array(count[some]), totals], ["cluster", "n", "total"])

    return run


def _assign(centroids: np.ndarray) -> Callable[[Batches], Batches]:
    def run(batches: Batches) -> Batches:
        for batch in batches:
            for at in range(0, batch.num_rows, BATCH):
                part = batch.slice(at, BATCH)
                cluster, distance = nearest(_matrix(part.column("vector")), centroids)
                yield pa.RecordBatch.from_arrays(
                    [part.column("vec_id"), pa.array(cluster.astype(np.int32)), pa.array(distance)], ["vec_id", "cluster", "distance"]
                )

    return run


def whole_numbers(embedding: Column, scale: int = SCALE) -> Column:
    """floor(scale * x) of each component."""

    def component(x: Column) -> Column:
        value = F.floor(x.cast("double") * scale)
        return F.when(F.abs(value) <= LARGEST, value).otherwise(F.raise_error(F.lit("a component is too large for exact distances")))

    return F.transform(embedding, component)


def cluster(embeddings: DataFrame, clusters: int = CLUSTERS, rounds: int = ROUNDS, seed: int = 2) -> DataFrame:
    """Cluster the vectors in ``embeddings`` (vec_id, embedding) of 64 components.

    Components count as floor(256 * x). The first centroids are the ``clusters``
    vectors with the smallest hash of ``seed`` and vec_id. Each round replaces a
    centroid by the floor of its vectors' mean; one without vectors stays.

    One row per vector: vec_id, cluster (from 0), distance (squared), and centroid,
    the components of its cluster's centroid. Vectors of another length, or with
    null or non-finite components, are left out; repeated rows count each; with
    fewer vectors than clusters there are fewer clusters, and none give no rows.
    Other columns are ignored. A component beyond 65,536 in size fails the job,
    because distances would no longer be exact.
    """
    spark, id_kind = embeddings.sparkSession, embeddings.schema["vec_id"].dataType.simpleString()
    value = F.col("embedding")
    usable = (F.size(value) == DIMENSIONS) & F.forall(value, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    vectors = embeddings.where(value.isNotNull() & F.coalesce(usable, F.lit(False))).select("vec_id", whole_numbers(value).alias("vector"))
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    first = vectors.orderBy(order.asc_nulls_last(), "vector").limit(clusters).collect()
    if not first:
        return spark.createDataFrame([], f"vec_id {id_kind}, cluster int, distance long, centroid array<long>")
    centroids = np.array([r["vector"] for r in first], np.int64)
    for _ in range(rounds):
        parts = vectors.select("vector").mapInArrow(_sums(centroids), "cluster int, n long, total array<long>")
        sums = [F.sum(F.col("total")[i]).alias(f"s{i}") for i in range(DIMENSIONS)]
        # One row per cluster.
        for r in parts.groupBy("cluster").agg(F.sum("n").alias("n"), *sums).collect():
            centroids[r["cluster"]] = np.array(r[2:], np.int64) // r["n"]
    found = vectors.mapInArrow(_assign(centroids), f"vec_id {id_kind}, cluster int, distance long")
    last = spark.createDataFrame([(i, c.tolist()) for i, c in enumerate(centroids)], "cluster int, centroid array<long>")
    return found.join(F.broadcast(last), "cluster").select("vec_id", "cluster", "distance", "centroid")


def with_inertia(clustered: DataFrame) -> DataFrame:
    """Add the distances summed over each vector's cluster, and over all vectors."""
    clustered = saved(clustered)
    # One row per cluster.
    sums = [(r["cluster"], r["inertia"]) for r in clustered.groupBy("cluster").agg(F.sum("distance").alias("inertia")).collect()]
    known = clustered.sparkSession.createDataFrame(sums, "cluster int, cluster_inertia long")
    return clustered.join(F.broadcast(known), "cluster").withColumn("inertia", F.lit(sum(s for _, s in sums)).cast("long"))
