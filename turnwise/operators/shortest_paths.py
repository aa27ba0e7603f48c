"""Shortest paths in a directed graph using breadth-first search."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct, when

from turnwise.storage.scratch import materialize

_HOPS_PER_CHECKPOINT = 7


def find_shortest_paths(edges: DataFrame, start_nodes: DataFrame) -> DataFrame:
    """Return each reachable ``node``, its minimum ``hops`` from a start, and predecessor ``via``.

    ``edges`` has the columns ``source`` and ``target``; ``start_nodes`` has the column ``node``.
    Ties are broken by the smallest predecessor. Search depth is unlimited.

    Each node gets a zero-cost self-loop, so one join and one aggregation extend all known paths by
    a hop. Several iterations run as one query before the lineage is truncated.
    """
    nodes = start_nodes.union(edges.select("target")).distinct()
    self_loops = nodes.selectExpr("node AS source", "node AS target", "0 AS cost")
    all_edges = materialize(
        edges.selectExpr("source", "target", "1 AS cost").union(self_loops)
    )

    is_hop = col("cost") == 1
    extended_path = struct(
        (col("way.hops") + 1).alias("hops"), col("source").alias("via")
    )
    shortest_path = F.min(when(is_hop, extended_path).otherwise(col("way"))).alias(
        "way"
    )
    empty_path = struct(
        lit(0).alias("hops"), when(lit(False), col("node")).alias("via")
    )
    visited = start_nodes.select(col("node").alias("source"), empty_path.alias("way"))
    depth = 0
    while True:
        for _ in range(_HOPS_PER_CHECKPOINT):
            expanded = (
                visited.join(all_edges, "source").groupBy("target").agg(shortest_path)
            )
            visited = expanded.withColumnRenamed("target", "source")
        visited = materialize(visited)
        depth += _HOPS_PER_CHECKPOINT
        if visited.filter(col("way.hops") == depth).isEmpty():
            return visited.select(col("source").alias("node"), "way.*")
