"""Connected components of large graphs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.session import checkpoint_dir


def saved(df: DataFrame) -> DataFrame:
    """Write ``df`` to the shared checkpoint folder and go on from there."""
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def connected_components(links: DataFrame) -> DataFrame:
    """Smallest node that each node reaches.

    ``links`` has two columns of node ids, integers or strings; direction, repeats
    and links of a node with itself don't matter, and no id may be null. Returns
    (node, component) for every node that has a link to another.

    Each pass joins every node's neighbours to the smallest of them, first the
    larger neighbours and then the smaller ones, until only stars are left;
    long chains shrink to half or less per pass. A hub's links are
    pre-aggregated before each shuffle, and the joins are ones whose skewed
    partitions adaptive execution can split.
    """
    a, b = (F.col(c) for c in links.columns)
    now = saved(links.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).where("a <> b").distinct())
    seen = None
    while (state := _state(now)) != seen:
        seen = state
        both = now.unionByName(now.select(F.col("b").alias("a"), F.col("a").alias("b")))
        low = both.groupBy("a").agg(F.least("a", F.min("b")).alias("low"))
        large = both.where("b > a").join(low, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        low = large.groupBy("a").agg(F.min("b").alias("low"))
        small = large.join(low, "a").where("b <> low").select(F.col("b").alias("a"), F.col("low").alias("b"))
        now = saved(small.unionByName(low.select("a", F.col("low").alias("b"))).distinct())
    roots = now.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return now.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(roots)


def _state(links: DataFrame):
    return links.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
