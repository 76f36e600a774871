"""Connected components of a distributed edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from syncsmith.llm.storage import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Component of each node of undirected ``edges`` (a, b): returns (node, root), one row per node.

    Each round merges every node into its neighbour (or itself) that comes first in a random order,
    which removes a constant share of the nodes, so the number of rounds grows with the logarithm of
    the longest path. Only minima are gathered per node, never its neighbours. An edge table
    without rows gives none.
    """
    rounds = []
    edges = materialize(edges.select("a", "b").where("a <> b").distinct(), "edges")
    while not edges.isEmpty():
        turn = F.lit(len(rounds))
        both = edges.union(edges.select("b", "a"))
        first = F.min(F.struct(F.xxhash64("b", turn).alias("h"), F.col("b").alias("id")))
        own = F.struct(F.xxhash64("a", turn).alias("h"), F.col("a").alias("id"))
        merged = materialize(
            both.groupBy("a").agg(first.alias("m")).select(F.col("a").alias("node"), F.least("m", own)["id"].alias("root")),
            "merged",
        )
        rounds.append(merged)
        a, b = merged.toDF("a", "to_a"), merged.toDF("b", "to_b")
        edges = materialize(
            edges.join(a, "a").join(b, "b").where("to_a <> to_b")
            .select(F.least("to_a", "to_b").alias("a"), F.greatest("to_a", "to_b").alias("b")).distinct(),
            "edges",
        )
    if not rounds:
        return edges.toDF("node", "root")
    out = rounds[0]
    for later in rounds[1:]:
        out = out.join(later.toDF("root", "next"), "root", "left").select("node", F.coalesce("next", "root").alias("root"))
    return out
