"""Connected components by alternating large-star and small-star steps.

Implements Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The number of
iterations is logarithmic in the length of a chain, and the edge count never increases.
Edges always point from the larger node, ``child``, to the smaller, ``parent``.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    greatest,
    least,
    lit,
    when,
)

from turnwise.operators.skew import salted_lookup_join
from turnwise.storage.scratch import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` with its ``component`` (the minimum node) and the component's ``size``.

    ``edges`` is undirected and has the columns ``source`` and ``target``. A self-loop or an edge
    with a null endpoint only declares that the node exists.
    """
    endpoints = edges.select(greatest("source", "target"), least("source", "target"))
    pairs = materialize(endpoints.toDF("child", "parent").dropna().distinct())
    directed_edges = pairs.filter(col("child") != col("parent"))
    edge_count = directed_edges.count()
    stars = merge_into_stars(directed_edges, edge_count)

    sizes = stars.groupBy("parent").agg((count("*") + 1).alias("size"))
    children = salted_lookup_join(stars, sizes, ["parent"], "child", edge_count)
    roots = sizes.select(col("parent").alias("child"), "parent", "size")
    self_loops = pairs.filter(col("child") == col("parent")).withColumn("size", lit(1))
    return (
        children.unionByName(roots)
        .unionByName(self_loops)
        .groupBy(col("child").alias("node"))
        .agg(F.min("parent").alias("component"), F.max("size").alias("size"))
    )


def merge_into_stars(edges: DataFrame, edge_count: int) -> DataFrame:
    """Iterate until every edge points directly to the minimum node of its component."""
    while not _is_star_forest(edges):
        edges = materialize(_large_star(edges, edge_count))
        edges = materialize(_small_star(edges, edge_count))
    return edges


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every child has exactly one parent and no children of its own."""
    endpoints = edges.unpivot([], ["child", "parent"], "role", "node")
    unconverged = bool_or(col("role") == "child") & (count("*") > 1)
    return (
        endpoints.groupBy("node")
        .agg(unconverged.alias("tangled"))
        .filter("tangled")
        .isEmpty()
    )


def _large_star(edges: DataFrame, edge_count: int) -> DataFrame:
    """Reattach each node's children to that node's minimum parent."""
    min_parents = _min_parents(edges).withColumnRenamed("child", "parent")
    joined = salted_lookup_join(edges, min_parents, ["parent"], "child", edge_count)
    return joined.select("child", coalesce("lowest", "parent").alias("parent"))


def _small_star(edges: DataFrame, edge_count: int) -> DataFrame:
    """Attach each node and its other parents to the node's minimum parent."""
    joined = salted_lookup_join(
        edges, _min_parents(edges), ["child"], "parent", edge_count
    )
    child = when(col("parent") == col("lowest"), col("child")).otherwise(col("parent"))
    return joined.select(child.alias("child"), col("lowest").alias("parent")).distinct()


def _min_parents(edges: DataFrame) -> DataFrame:
    return edges.groupBy("child").agg(F.min("parent").alias("lowest"))
