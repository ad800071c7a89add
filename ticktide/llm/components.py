"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticktide.llm.common import stored


def connected_components(edges: DataFrame) -> DataFrame:
    """``node, component`` for the ends of ``a, b`` edges; a component is its smallest node.

    Every pass points neighbours to the smallest one they see, first those above a node,
    then those below it, until no edge moves. Passes grow with the logarithm of a
    component's width. Minima are aggregated before the shuffle, so a node with many
    edges doesn't land in one task.
    """
    edges = stored(edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                   .filter("a != b").distinct(), "component-edges")
    state = None
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
        above = both.filter("b > a").join(lowest, "a").select(F.col("b").alias("a"),
                                                             F.col("low").alias("b"))
        lowest = above.groupBy("a").agg(F.min("b").alias("low"))
        below = above.join(lowest, "a")
        edges = stored(below.select(F.col("b").alias("a"), F.col("low").alias("b"))
                       .union(lowest).filter("a != b").distinct(), "component-edges")
        before, state = state, edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if state == before:
            break
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        edges.select(F.col("b"), F.col("b")).distinct())
