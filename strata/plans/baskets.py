"""Market-basket analysis: products bought together in the same order."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.plans.gold import with_star
from strata.plans.reports import materialised


# Lines of an order that one task pairs with each other at most.
LINES_PER_PIECE = 500


def product_pair_affinity(sales: DataFrame, min_orders: int = 20) -> DataFrame:
    """Pairs of products found together in at least ``min_orders`` baskets,
    with support, confidence both ways, and lift.

    A basket is the set of distinct product keys of one order number. Items
    in fewer than ``min_orders`` baskets cannot be part of a frequent pair,
    so they are dropped first. The rest is joined with itself by order, and
    pairs are counted before the shuffle. An order with very many lines is cut
    into pieces, each of which meets all lines of the order in another task.
    """
    lines = sales.filter(F.col("sls_ord_num").isNotNull() & F.col("sls_prd_key").isNotNull()).select(
        F.col("sls_ord_num").alias("order_number"), F.col("sls_prd_key").alias("product")
    )
    basket_items = materialised(lines.distinct())
    n_baskets = basket_items.select("order_number").distinct().count()
    item_counts = basket_items.groupBy("product").agg(F.count(F.lit(1)).alias("n_item"))
    frequent = item_counts.filter(F.col("n_item") >= min_orders)
    kept = basket_items.join(frequent.select("product"), "product", "left_semi")
    sizes = kept.groupBy("order_number").agg(F.ceil(F.count(F.lit(1)) / LINES_PER_PIECE).cast("int").alias("pieces"))
    kept = materialised(kept.join(sizes, "order_number"))
    left = kept.select(
        "order_number", F.pmod(F.hash("product"), "pieces").alias("piece"), F.col("product").alias("product_a")
    )
    right = kept.select(
        "order_number",
        F.explode(F.sequence(F.lit(0), F.col("pieces") - 1)).alias("piece"),
        F.col("product").alias("product_b"),
    )
    pairs = (
        left.join(right, ["order_number", "piece"])
        .filter("product_a < product_b")
        .groupBy("product_a", "product_b")
        .agg(F.count(F.lit(1)).alias("orders_together"))
        .filter(F.col("orders_together") >= min_orders)
    )
    na = item_counts.select(F.col("product").alias("product_a"), F.col("n_item").alias("n_a"))
    nb = item_counts.select(F.col("product").alias("product_b"), F.col("n_item").alias("n_b"))
    n = F.lit(float(n_baskets))
    together = F.col("orders_together").cast("double")
    return (
        pairs.join(na, "product_a")
        .join(nb, "product_b")
        .select(
            "product_a",
            "product_b",
            "orders_together",
            (together / n).alias("support"),
            (together / F.col("n_a")).alias("confidence_ab"),
            (together / F.col("n_b")).alias("confidence_ba"),
            (together / n * n * n / (F.col("n_a").cast("double") * F.col("n_b"))).alias("lift"),
        )
    )


# Reference SQL (DuckDB) over the raw feeds: a brute-force pair count.
PRODUCT_PAIR_AFFINITY_SQL = with_star(
    "WITH b AS (SELECT DISTINCT sls_ord_num AS o, sls_prd_key AS x FROM silver_sales"
    " WHERE sls_ord_num IS NOT NULL AND sls_prd_key IS NOT NULL),"
    " n AS (SELECT count(DISTINCT o)::DOUBLE AS n FROM b),"
    " i AS (SELECT x, count(*)::DOUBLE AS c FROM b GROUP BY x),"
    " p AS (SELECT b1.x AS a, b2.x AS bb, count(*)::BIGINT AS t FROM b b1 JOIN b b2 ON b1.o = b2.o"
    " AND b1.x < b2.x GROUP BY 1, 2 HAVING count(*) >= 20)"
    " SELECT p.a AS product_a, p.bb AS product_b, p.t AS orders_together, p.t / n.n AS support,"
    " p.t / ia.c AS confidence_ab, p.t / ib.c AS confidence_ba, p.t / n.n * n.n * n.n / (ia.c * ib.c) AS lift"
    " FROM p, n, i ia, i ib WHERE ia.x = p.a AND ib.x = p.bb"
)
