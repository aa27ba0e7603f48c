"""Connected components over integer node ids, with most of the work done within partitions."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from turnwise.llm.batches import Columns, map_batches
from turnwise.llm.workspace import Workspace
from turnwise.operators.components import merge_into_stars

LINKS_PER_BLOCK = 1_000_000


def build_star_edges(workspace: Workspace, edges: DataFrame) -> DataFrame:
    """Return an edge from each non-root ``source`` to its component's smallest node, ``target``.

    Each partition is first reduced to star graphs locally, which shortens the paths that the
    cross-partition iterations have to traverse.
    """
    edges = workspace.store(edges)
    edge_count = edges.count()
    partitioned = edges.repartition(edge_count // LINKS_PER_BLOCK + 1)
    local_stars = workspace.store(
        map_batches(partitioned, _reduce_block_to_stars, "child long, parent long")
    )
    return merge_into_stars(local_stars, edge_count).toDF("source", "target")


def _reduce_block_to_stars(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    edge_arrays = [
        np.column_stack([batch["source"], batch["target"]]) for batch in batches
    ]
    if not edge_arrays:
        return
    nodes, edges = np.unique(np.concatenate(edge_arrays), return_inverse=True)
    roots = np.arange(len(nodes))
    while len(edges := edges[edges[:, 0] != edges[:, 1]]):
        np.minimum.at(roots, edges.max(axis=1), edges.min(axis=1))
        while ((grandparents := roots[roots]) != roots).any():
            roots = grandparents
        edges = roots[edges]
    children = np.flatnonzero(nodes[roots] != nodes)
    yield {"child": nodes[children], "parent": nodes[roots[children]]}
