"""Connected components of large graphs as DataFrame jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tracewright.session import materialize

#: Rounds that follow the smallest id; they settle stars at once.  Later rounds follow a new random order each,
#: which shrinks every other shape by a constant factor.
BY_ID = 3


def components(links: DataFrame) -> DataFrame:
    """``node, component`` for the ends ``a, b`` of all links; a component is named by one of its nodes.

    Each round moves every node to its first neighbour in the round's order
    and keeps the links between different nodes, until none is left.  Only
    tables of links and nodes are written, and nothing reaches the driver.
    """
    edges = materialize(links.select("a", "b").where("a != b").distinct(), "links")
    labels, round_ = None, 0
    while not edges.isEmpty():
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        order = F.col("b") if round_ < BY_ID else F.xxhash64("b", F.lit(round_))
        own = F.col("a") if round_ < BY_ID else F.xxhash64("a", F.lit(round_))
        moves = (both.groupBy("a").agg(F.min(F.struct(order.alias("o"), F.col("b").alias("to"))).alias("next"))
                 .select("a", F.when(F.col("next.o") < own, F.col("next.to")).otherwise(F.col("a")).alias("to")))
        moves = materialize(moves, "moves")
        if labels is None:
            labels = moves.select(F.col("a").alias("node"), F.col("to").alias("component"))
        else:
            labels = (labels.join(moves, labels.component == moves.a, "left")
                      .select("node", F.coalesce("to", "component").alias("component")))
        moved_b = moves.select(F.col("a").alias("b"), F.col("to").alias("to_b"))
        edges = materialize(edges.join(moves, "a").join(moved_b, "b")
                            .select(F.least("to", "to_b").alias("a"), F.greatest("to", "to_b").alias("b"))
                            .where("a != b").distinct(), "links")
        round_ += 1
    if labels is None:
        return edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return materialize(labels, "labels")
