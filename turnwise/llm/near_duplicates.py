"""Near-duplicate document clustering using a Hamming join on b-bit MinHash signatures.

1. Collapse documents with identical shingle sets into one node.
2. Compare each node with the pivots of its buckets. This connects a duplicate cluster of any size
   with only a few comparisons per node.
3. Find all close pairs across different components, recovering any edges that step 2 missed.

Every edge is verified against the full shingle sets. With the default index, a pair falls outside
the Hamming radius with probability 0.000015 at a similarity of 0.75, and 0.0000001 at 0.8.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    first,
    monotonically_increasing_id,
    struct,
    when,
)

from turnwise.llm import documents, hamming
from turnwise.llm.batches import with_computed_columns
from turnwise.llm.hamming import HammingIndex
from turnwise.llm.linking import build_star_edges
from turnwise.llm.minhash import SKETCH_FIELDS, Similarity
from turnwise.llm.workspace import Workspace
from turnwise.storage.scratch import materialize


def near_duplicate_groups(
    docs: DataFrame,
    similarity: Similarity = Similarity(),
    index: HammingIndex = HammingIndex(),
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each row of ``docs``.

    ``component_id`` is the smallest id in the row's connected component of near-duplicates, and
    ``kept`` is true if it equals the row's id. Duplicate rows get the same result. Texts that are
    null or have no words never match. Rows with a null id never match either; they are kept and
    have a null ``component_id``.
    """
    groups = _with_representatives(docs, similarity, index)
    representative_id = col("leader.doc_id")
    is_representative = col("doc_id").eqNullSafe(representative_id)
    return groups.select(
        "doc_id",
        "n_shingles",
        representative_id.alias("component_id"),
        is_representative.alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    similarity: Similarity = Similarity(),
    index: HammingIndex = HammingIndex(),
) -> DataFrame:
    """Deduplicate ``docs`` to one row per ``near_duplicate_groups`` group, keeping all columns.

    The row with the smallest id is kept, with ties broken by text hash. If several rows share both
    id and text, an arbitrary one is kept.
    """
    groups = _with_representatives(docs, similarity, index)
    representatives = groups.filter(struct(*documents.KEY_COLUMNS) == col("leader"))
    key_counts = representatives.groupBy(*documents.KEY_COLUMNS).count()
    is_unique = col("count") == 1
    unique_docs, duplicate_docs = (
        documents.attach(docs, key_counts.filter(condition).drop("count"), "inner")
        for condition in (is_unique, ~is_unique)
    )
    return unique_docs.union(duplicate_docs.dropDuplicates(["doc_id", "text"]))


def _with_representatives(
    docs: DataFrame, similarity: Similarity, index: HammingIndex
) -> DataFrame:
    """Return each row's key, ``n_shingles`` and ``leader`` (the smallest key in its group)."""
    doc_key = struct(*documents.KEY_COLUMNS)
    with Workspace(docs.sparkSession) as workspace:
        sketches = with_computed_columns(
            documents.select_key_and_text(docs),
            lambda texts: similarity.sketch(texts, index),
            SKETCH_FIELDS,
            col("text"),
        )
        eligible_digest = when(col("doc_id").isNotNull(), col("digest"))
        sketches = workspace.store(
            sketches.drop("text").withColumn("digest", eligible_digest)
        )

        sketch_struct = struct("n_shingles", "signature", "parity")
        # Assign node ids in key order so that each group's smallest node is its representative.
        nodes = workspace.store(
            sketches.filter(col("digest").isNotNull())
            .groupBy("digest")
            .agg(F.min(doc_key).alias("first"), first(sketch_struct).alias("item"))
            .orderBy("first")
            .withColumn("node", monotonically_increasing_id())
        )
        grouped_nodes = _with_group(
            nodes, _find_duplicate_edges(workspace, docs, nodes, similarity, index)
        )
        representatives = nodes.select(
            col("node").alias("group"), col("first").alias("leader")
        )
        representative_by_digest = grouped_nodes.join(representatives, "group").select(
            "digest", "leader"
        )
        return materialize(
            sketches.join(representative_by_digest, "digest", "left").select(
                *documents.KEY_COLUMNS,
                "n_shingles",
                coalesce("leader", doc_key).alias("leader")
            )
        )


def _find_duplicate_edges(
    workspace: Workspace,
    docs: DataFrame,
    nodes: DataFrame,
    similarity: Similarity,
    index: HammingIndex,
) -> DataFrame:
    """Return the connected components of all verified pairs as star edges."""
    items = nodes.select("node", "item")
    bucket_members = hamming.find_shared_buckets(workspace, items, index)
    candidate_keys = nodes.join(
        bucket_members.select("node").distinct(), "node"
    ).select("first.*", "node")
    texts = workspace.store(
        documents.select_key_and_text(docs)
        .join(candidate_keys, [*documents.KEY_COLUMNS])
        .select("node", "text")
    )

    candidates = hamming.find_pivot_pairs(
        bucket_members, items, index, similarity.is_possible
    )
    pivot_edges = build_star_edges(
        workspace, _verify_pairs(candidates, texts, similarity)
    )

    grouped_items = _with_group(items, pivot_edges)
    candidates = hamming.find_cross_group_pairs(
        workspace, bucket_members, grouped_items, index, similarity.is_possible
    )
    return build_star_edges(
        workspace, pivot_edges.union(_verify_pairs(candidates, texts, similarity))
    )


def _with_group(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    joined = nodes.join(edges.toDF("node", "group"), "node", "left")
    return joined.withColumn("group", coalesce("group", "node"))


def _verify_pairs(
    pairs: DataFrame, texts: DataFrame, similarity: Similarity
) -> DataFrame:
    text_pairs = pairs.join(texts.toDF("source", "left"), "source")
    text_pairs = text_pairs.join(texts.toDF("target", "right"), "target")
    checked_pairs = with_computed_columns(
        text_pairs, similarity.confirm, "alike boolean", col("left"), col("right")
    )
    return checked_pairs.filter("alike").select("source", "target")
