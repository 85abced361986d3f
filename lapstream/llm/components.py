"""Connected components of a graph whose links are rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lapstream.llm.stored import stored


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (the smallest node it can reach) from links ``a``, ``b``.

    Only nodes that are not the smallest of their component are listed. Every round re-hangs the
    neighbours of each node on its smallest neighbour, first the larger ones, then the smaller ones, until
    each component is a star around its smallest node. The number of rounds grows with the logarithm of the graph's
    size, and no round holds a node's neighbours together.
    """
    edges = links.filter("a <> b").select(
        F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low")
    )
    edges, state = stored(edges.distinct()), None
    while True:
        found = edges.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("high", "low"))).first()
        if found == state or not found[0]:
            return edges.select(F.col("high").alias("node"), F.col("low").alias("component"))
        state = found
        both = edges.selectExpr("high node", "low other").unionAll(edges.selectExpr("low node", "high other"))
        least = both.groupBy("node").agg(F.min("other").alias("least"))
        larger = (
            both.filter("other > node")
            .join(least, "node")
            .select(F.col("other").alias("high"), F.least("node", "least").alias("low"))
        )
        least = larger.groupBy("high").agg(F.min("low").alias("least"))
        smaller = larger.join(least, "high").filter("low <> least").selectExpr("low high", "least low")
        edges = stored(smaller.unionAll(least.selectExpr("high", "least low")).distinct())
