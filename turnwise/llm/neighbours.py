"""Approximate nearest neighbour search using multiprobe cross-polytope LSH and exact reranking.

Each vector is indexed in one bucket per hash table, and each query probes its most likely buckets.
The number of probes needed depends on the data, so it is calibrated: a bounded sample of queries is
searched by brute force, and the smallest probe count that reaches the target recall is used.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    countDistinct,
    dense_rank,
    exists,
    explode,
    forall,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    xxhash64,
)
from pyspark.sql.types import StructType

from turnwise.llm.arrays import run_bounds
from turnwise.llm.batches import Columns, map_batches
from turnwise.llm.cross_polytope import CrossPolytopeHash
from turnwise.llm.reranking import MATCH_FIELDS, Vectors, rerank_candidates
from turnwise.llm.workspace import Workspace
from turnwise.storage.scratch import materialize


@dataclass(frozen=True)
class SearchSettings:
    """LSH index parameters and the target ``recall``, measured on ``sample_queries`` queries.

    Buckets hold about ``bucket_rows`` vectors on average. To handle skew, buckets larger than
    ``slice_rows`` are salted into slices, and the bucket's queries are replicated to each slice.
    """

    tables: int = 8
    bucket_rows: int = 64
    slice_rows: int = 512
    recall: float = 0.97
    sample_queries: int = 256
    seed: int = 0


def nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 10,
    settings: SearchSettings = SearchSettings(),
) -> DataFrame:
    """Return each query's approximate top ``k``: ``query_id``, ``rank``, ``vec_id`` and ``score``.

    Both inputs need ``vec_id`` and ``embedding``; other columns are ignored. ``score`` is the exact
    Euclidean distance, with ties broken by the smaller id. A query never matches its own id, and
    gets fewer than ``k`` rows only if no more neighbours exist. ``probes`` (per hash table) and
    ``sample_recall`` report the calibration results.

    Rows are excluded if their id is null or their vector is null, empty, all zeros or contains a
    null or non-finite value. Shorter vectors are zero-padded. Rows that share an id are treated as
    one item, scored by their minimum distance.
    """
    with Workspace(vectors.sparkSession) as workspace:
        vectors = workspace.store(
            _limit_duplicate_vectors(_filter_valid_vectors(vectors), k)
        )
        queries = workspace.store(_filter_valid_vectors(queries).distinct())
        num_rows, num_ids = vectors.agg(count("*"), countDistinct("vec_id")).first()
        max_dimensions = (
            vectors.union(queries).agg(F.max(size("embedding"))).first()[0] or 1
        )
        bits = max((num_rows // settings.bucket_rows).bit_length() - 1, 0)
        hasher = CrossPolytopeHash(
            1 << (max_dimensions - 1).bit_length(), bits, settings.tables, settings.seed
        )
        num_probes, recall = _calibrate_probes(vectors, queries, hasher, k, settings)
        calibration_columns = {"probes": lit(num_probes), "sample_recall": lit(recall)}

        num_slices = ceil(count("*") / settings.slice_rows).alias("slices")
        slice_counts = (
            _assign_buckets(vectors, hasher, carry=False)
            .groupBy("bucket")
            .agg(num_slices)
        )
        skewed_buckets = workspace.store(slice_counts.filter(col("slices") > 1))
        matches = workspace.store(
            _search_buckets(vectors, queries, skewed_buckets, hasher, num_probes, k)
        )
        # Retry queries in sparse regions with more probes until they have enough matches.
        while num_probes < 1 << bits:
            completed_ids = (
                matches.filter(col("rank") == min(k, num_ids))
                .select("query_id")
                .toDF("vec_id")
            )
            pending_queries = workspace.store(
                queries.join(completed_ids, "vec_id", "anti")
            )
            if pending_queries.isEmpty():
                break
            num_probes *= 8
            new_matches = _search_buckets(
                vectors, pending_queries, skewed_buckets, hasher, num_probes, k
            )
            matches = workspace.store(_rank_matches(matches.union(new_matches), k))
        return materialize(matches.withColumns(calibration_columns))


def _filter_valid_vectors(df: DataFrame) -> DataFrame:
    is_float32 = dict(df.dtypes)["embedding"] == "array<float>"
    embedding = col("embedding").cast("array<float>" if is_float32 else "array<double>")
    df = df.select(col("vec_id").cast("long"), embedding.alias("embedding"))
    is_finite = forall("embedding", lambda x: F.abs(x) < float("inf"))
    is_nonzero = exists("embedding", lambda x: x != 0)
    return df.filter(col("vec_id").isNotNull() & is_finite & is_nonzero)


def _limit_duplicate_vectors(vectors: DataFrame, k: int) -> DataFrame:
    """Keep the ``k + 1`` smallest ids per embedding; tie-breaking would exclude the rest anyway."""
    id_rank = dense_rank().over(Window.partitionBy("embedding").orderBy("vec_id"))
    ranked = vectors.withColumn("place", id_rank).filter(col("place") <= k + 1)
    return ranked.drop("place").distinct()


def _rank_matches(matches: DataFrame, k: int) -> DataFrame:
    rank = row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    return (
        matches.groupBy("query_id", "vec_id")
        .agg(F.min("score").alias("score"))
        .select("query_id", rank.alias("rank"), "vec_id", "score")
        .filter(col("rank") <= k)
    )


def _assign_buckets(
    vectors: DataFrame,
    hasher: CrossPolytopeHash,
    num_probes: int = 1,
    carry: bool = True,
) -> DataFrame:
    """Emit one ``bucket`` row per vector, hash table and probe, with input columns if ``carry``."""
    passthrough_schema = vectors.schema if carry else StructType()

    def hash_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            batch_vectors = Vectors.of(batch, hasher.dimensions)._replace(
                ids=np.arange(batch.num_rows)
            )
            for row_indices, values in batch_vectors.blocks(
                hasher.tables * num_probes * hasher.dimensions
            ):
                buckets = (
                    hasher.buckets(values)
                    if num_probes == 1
                    else hasher.probes(values, num_probes)
                )
                row_indices = np.repeat(row_indices, buckets[0].size)
                columns = {
                    name: batch[name].take(row_indices)
                    for name in passthrough_schema.names
                }
                yield columns | {"bucket": buckets.ravel()}

    return map_batches(
        vectors,
        hash_partition,
        StructType([*passthrough_schema, *StructType.fromDDL("bucket long")]),
    )


def _search_buckets(
    vectors: DataFrame,
    queries: DataFrame,
    skewed_buckets: DataFrame,
    hasher: CrossPolytopeHash,
    num_probes: int,
    k: int,
) -> DataFrame:
    """Co-partition vectors and queries by bucket slice, and return each query's top ``k`` matches.

    Each slice's vectors are buffered in memory while its queries are streamed.
    """
    num_slices = coalesce("slices", lit(1))
    build_side = _assign_buckets(vectors, hasher).join(skewed_buckets, "bucket", "left")
    build_side = build_side.withColumns(
        {"slice": pmod(xxhash64("vec_id"), num_slices), "asks": lit(0)}
    )
    probe_side = _assign_buckets(queries, hasher, num_probes).join(
        skewed_buckets, "bucket", "left"
    )
    probe_side = probe_side.withColumn(
        "slice", explode(sequence(lit(0), num_slices - 1))
    )
    combined = build_side.unionByName(probe_side.withColumn("asks", lit(1))).drop(
        "slices"
    )

    def iter_block_pairs(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tuple[Vectors, Vectors]]:
        current_key, vector_blocks = None, []
        for batch in batches:
            batch_vectors = Vectors.of(batch, hasher.dimensions)
            buckets, slices, is_query = (
                batch[name].to_numpy() for name in ("bucket", "slice", "asks")
            )
            for start, end in pairwise(run_bounds(buckets, slices, is_query)):
                if (buckets[start], slices[start]) != current_key:
                    current_key, vector_blocks = (buckets[start], slices[start]), []
                if is_query[start]:
                    yield from (
                        (batch_vectors.rows(start, end), block)
                        for block in vector_blocks
                    )
                else:
                    vector_blocks.append(batch_vectors.rows(start, end))

    sorted_rows = combined.repartition("bucket", "slice").sortWithinPartitions(
        "bucket", "slice", "asks"
    )
    matches = map_batches(
        sorted_rows,
        lambda batches: rerank_candidates(iter_block_pairs(batches), k),
        MATCH_FIELDS,
    )
    return _rank_matches(matches, k)


def _calibrate_probes(
    vectors: DataFrame,
    queries: DataFrame,
    hasher: CrossPolytopeHash,
    k: int,
    settings: SearchSettings,
) -> tuple[int, float]:
    """Return the fewest probes meeting the target recall on a sample, and the recall achieved."""

    def collect_vectors(df: DataFrame) -> Vectors:
        table = df.toArrow()
        columns = {name: table[name].combine_chunks() for name in table.column_names}
        return Vectors.of(pa.record_batch(columns), hasher.dimensions)

    def search_brute_force(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        vector_batches = (Vectors.of(batch, hasher.dimensions) for batch in batches)
        blocks = (
            block
            for batch in vector_batches
            for block in batch.blocks(32 * hasher.dimensions)
        )
        return rerank_candidates(((sample, block) for block in blocks), k)

    unique_queries = queries.groupBy("vec_id").agg(
        F.min("embedding").alias("embedding")
    )
    sample = collect_vectors(
        unique_queries.orderBy(xxhash64("vec_id")).limit(settings.sample_queries)
    )
    ground_truth = _rank_matches(
        map_batches(vectors, search_brute_force, MATCH_FIELDS), k
    )
    # Safe to broadcast: ``ground_truth`` has at most ``k`` rows per sampled query.
    grouped_neighbours = vectors.join(broadcast(ground_truth), "vec_id").groupBy(
        "query_id", "rank"
    )
    true_neighbours = collect_vectors(
        grouped_neighbours.agg(F.min("embedding"))
        .drop("rank")
        .toDF("vec_id", "embedding")
    )
    if not len(true_neighbours.ids):
        return 1, 1.0

    neighbour_buckets = hasher.buckets(true_neighbours.values)
    max_probes = 16
    while True:
        required_probes = []
        for block in sample.blocks(hasher.tables * max_probes * hasher.dimensions):
            for query_id, probed_buckets in zip(
                block.ids, hasher.probes(block.values, max_probes)
            ):
                hits = (
                    neighbour_buckets[true_neighbours.ids == query_id, :, None]
                    == probed_buckets
                ).any(axis=1)
                required_probes += np.where(
                    hits.any(axis=1), hits.argmax(axis=1) + 1, max_probes + 1
                ).tolist()
        num_probes = int(np.quantile(required_probes, settings.recall, method="higher"))
        if num_probes <= max_probes:
            return num_probes, float(np.mean(np.array(required_probes) <= num_probes))
        max_probes *= 4
