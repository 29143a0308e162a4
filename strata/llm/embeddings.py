"""Near-duplicate embeddings by collisions on sorted projections.

Every vector is projected on many random directions. On each, a window holds
the vectors beyond a cut, in sorted order; two vectors collide there if both lie
in it, near each other. Close vectors collide on far more directions than
others do. The number of directions is set so that a pair at the wanted
similarity collides a few times with a given probability; closer pairs do so
almost surely. Every pair that collides at all and passes the exact cosine is
linked.

A window beyond a cut holds a small share of the vectors, so the pairs to look
at stay few, and grow far more slowly than the square of the corpus.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from statistics import NormalDist

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.runs import runs
from strata.operators.components import connected_components, saved

COSINE = 0.93
RECALL = 0.999
COLLISIONS = 2
WINDOW_ROWS = 64
BLOCK_ROWS = 1024
SEED = 17


def cut_for(rows: int, window_rows: int = WINDOW_ROWS) -> float:
    """Cut beyond which about ``window_rows`` of ``rows`` unit vectors lie, within limits that bound the directions."""
    share = min(0.16, max(0.0005, window_rows / max(1, rows)))
    return NormalDist().inv_cdf(1 - share)


def collision_chance(cut: float, cosine: float) -> float:
    """Chance that two unit vectors at this cosine both lie beyond the cut on a random direction."""
    x = np.linspace(cut, cut + 8, 4001)
    rest = math.sqrt(max(1e-12, 1 - cosine**2))
    beyond = np.array([0.5 * math.erfc((cut - cosine * v) / rest / math.sqrt(2)) for v in x])
    return float(np.trapezoid(np.exp(-(x**2) / 2) / math.sqrt(2 * math.pi) * beyond, x))


def directions_for(cut: float, cosine: float, recall: float, collisions: int) -> int:
    """Fewest directions on which a pair at ``cosine`` collides ``collisions`` times with chance ``recall``."""
    p = collision_chance(cut, cosine)

    def missed(n: int) -> float:
        return sum(math.comb(n, k) * p**k * (1 - p) ** (n - k) for k in range(collisions))

    low, high = collisions, 2 * collisions
    while missed(high) > 1 - recall:
        low, high = high, 2 * high
    while low < high:
        middle = (low + high) // 2
        low, high = (low, middle) if missed(middle) <= 1 - recall else (middle + 1, high)
    return high


def _directions(n: int, width: int) -> np.ndarray:
    return np.random.default_rng(SEED).standard_normal((width, n))


def _unit(vectors: pa.ChunkedArray | pa.Array, width: int) -> np.ndarray:
    flat = vectors.combine_chunks() if isinstance(vectors, pa.ChunkedArray) else vectors
    x = flat.flatten().to_numpy().astype(np.float64).reshape(-1, width)
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def link_similar(
    vectors: DataFrame,
    cosine: float = COSINE,
    recall: float = RECALL,
    collisions: int = COLLISIONS,
) -> DataFrame:
    """Near-duplicates among vectors with the same label.

    ``vectors`` has ``vec_id``, ``embedding`` (array of numbers) and ``label``.
    Returns one row per input row: ``vec_id``, ``n_links`` (other rows linked
    directly), ``component_id`` (smallest vec_id reachable by links, itself
    included) and ``kept`` (vec_id = component_id). Rows whose label or vector
    is null, and vectors that are empty, zero or hold null or non-finite
    components, link with nothing. Vectors of different lengths don't link.

    Equal vectors of a label are one point with a weight, so a vector that many
    rows share costs no more than any other. Every window counts links in
    blocks and passes on sums and a spanning tree, never all pairs.
    """
    finite = "forall(embedding, x -> x IS NOT NULL AND NOT isnan(x) AND abs(x) < double('Infinity'))"
    usable = F.expr(f"coalesce(label IS NOT NULL AND {finite} AND exists(embedding, x -> x <> 0), false)")
    # Floats travel as floats, at half the size; cosines are taken in double precision all the same.
    kind = "array<float>" if vectors.schema["embedding"].dataType.simpleString() == "array<float>" else "array<double>"
    rows = vectors.select("vec_id", "label", F.when(usable, F.col("embedding").cast(kind)).alias("embedding"))
    points = (
        rows.where("embedding IS NOT NULL")
        .groupBy("label", "embedding")
        .agg(F.min("vec_id").alias("point"), F.count("*").alias("weight"))
        .where("point IS NOT NULL")
    )
    points = saved(points)
    sizes = points.groupBy(F.size("embedding").alias("width"), "label").count().groupBy("width").agg(F.max("count"))
    found = None
    for width, largest in sizes.collect():  # one pass per vector length; a corpus has one as a rule
        some = _link(points.where(F.size("embedding") == width), width, largest, cosine, recall, collisions)
        found = some if found is None else found.unionByName(some)
    if found is None:
        alone = F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id")
        return rows.select("vec_id", *alone, F.col("vec_id").isNotNull().alias("kept"))
    found = saved(found)
    nodes = connected_components(found.where("other IS NOT NULL").select("point", "other"))
    linked = found.groupBy("point").agg(F.sum("links").alias("links"))
    known = (
        points.join(linked, "point", "left")
        .join(nodes, F.col("point") == F.col("node"), "left")
        .select(
            F.col("label").alias("_label"),
            F.col("embedding").alias("_embedding"),
            (F.coalesce("links", F.lit(0)) + F.col("weight") - 1).alias("n_links"),
            F.coalesce("component", "point").alias("component_id"),
        )
    )
    same = (F.col("label") == F.col("_label")) & (F.col("embedding") == F.col("_embedding"))
    return rows.join(known, same, "left").select(
        "vec_id",
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
        F.coalesce("component_id", "vec_id").alias("component_id"),
        F.coalesce(F.col("vec_id") == F.coalesce("component_id", "vec_id"), F.lit(False)).alias("kept"),
    )


def _link(points: DataFrame, width: int, largest: int, cosine: float, recall: float, collisions: int) -> DataFrame:
    """(point, links, other): partial sums of linked weights, and links that connect each group."""
    cut = cut_for(largest)
    n = directions_for(cut, cosine, recall, collisions)
    reach = 6 * math.sqrt(2 - 2 * cosine)  # no pair at the wanted cosine lies further apart on any direction

    @F.arrow_udf("array<int>")
    def beyond(embedding: pa.Array) -> pa.Array:
        parts = []
        for i in range(0, len(embedding), BLOCK_ROWS):
            inside = _unit(embedding.slice(i, BLOCK_ROWS), width) @ _directions(n, width) >= cut
            ends = np.concatenate([[0], np.cumsum(inside.sum(axis=1))]).astype(np.int32)
            parts.append(pa.ListArray.from_arrays(pa.array(ends), pa.array(np.nonzero(inside)[1].astype(np.int32))))
        return pa.concat_arrays(parts) if parts else pa.array([], pa.list_(pa.int32()))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lines = _directions(n, width)
        for run in runs(batches, "window"):
            direction = run["direction"][0].as_py()
            x = _unit(run["embedding"], width)
            order = np.argsort(x @ lines[:, direction], kind="stable")
            x, point, weight = x[order], run["point"].to_numpy()[order], run["weight"].to_numpy()[order]
            value = x @ lines[:, direction]
            links, tree = _count(x, value, weight, lines, direction, cut, cosine, reach)
            at = np.flatnonzero(links)
            a, b = tree
            if len(at) or len(a):
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(np.concatenate([point[at], point[a]])),
                        pa.array(np.concatenate([links[at], np.zeros(len(a), np.int64)])),
                        pa.array([None] * len(at) + point[b].tolist(), pa.int64()),
                    ],
                    ["point", "links", "other"],
                )

    dealt = points.select("point", "weight", "embedding", "label", F.explode(beyond(F.col("embedding"))).alias("direction"))
    dealt = dealt.withColumn("window", F.xxhash64("label", "direction")).drop("label")
    return dealt.repartition("window").sortWithinPartitions("window").mapInArrow(compare, "point long, links long, other long")


def _count(
    x: np.ndarray,
    value: np.ndarray,
    weight: np.ndarray,
    lines: np.ndarray,
    direction: int,
    cut: float,
    cosine: float,
    reach: float,
) -> tuple[np.ndarray, tuple[np.ndarray, np.ndarray]]:
    """Linked weight of each vector of a window, and a forest over its links.

    A pair is counted in the first window that holds it, so the sums over all
    windows count it once.
    """
    n = len(x)
    links, root = np.zeros(n, np.int64), np.arange(n)
    trees: list[tuple[np.ndarray, np.ndarray]] = []
    for i in range(0, n, BLOCK_ROWS):
        block = slice(i, min(n, i + BLOCK_ROWS))
        stop = int(np.searchsorted(value, value[block.stop - 1] + reach, side="right"))
        for j in range(i, stop, BLOCK_ROWS):
            other = slice(j, min(stop, j + BLOCK_ROWS))
            close = x[block] @ x[other].T >= cosine
            if i == j:
                close = np.triu(close, 1)
            if not close.any():
                continue
            rows, columns = np.flatnonzero(close.any(axis=1)), np.flatnonzero(close.any(axis=0))
            a = (x[block][rows] @ lines[:, :direction] >= cut).astype(np.float32)
            b = (x[other][columns] @ lines[:, :direction] >= cut).astype(np.float32)
            first = a @ b.T == 0
            linked = close[np.ix_(rows, columns)] & first
            links[rows + i] += linked @ weight[other][columns]
            links[columns + j] += weight[block][rows] @ linked
            left, right = np.nonzero(linked)
            trees.append(_spanning(root, rows[left] + i, columns[right] + j))
    if not trees:
        return links, (np.zeros(0, np.int64), np.zeros(0, np.int64))
    return links, (np.concatenate([t[0] for t in trees]), np.concatenate([t[1] for t in trees]))


def _spanning(root: np.ndarray, a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Those of the links (a, b) that join two groups so far apart; ``root`` keeps the groups."""
    chosen = []

    def top(i: int) -> int:
        while root[i] != i:
            root[i] = root[root[i]]
            i = root[i]
        return i

    for k, (i, j) in enumerate(zip(a.tolist(), b.tolist(), strict=True)):
        i, j = top(i), top(j)
        if i != j:
            root[j] = i
            chosen.append(k)
    return a[chosen], b[chosen]
