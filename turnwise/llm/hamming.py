"""Similarity join of signatures by Hamming distance, using multi-index hashing.

Based on Norouzi et al., "Fast Search in Hamming Space with Multi-Index Hashing" (2012). Each
signature is split into chunks. If two signatures are within the search radius, then by the
pigeonhole principle some chunk differs in at most ``errors`` symbols. Each chunk is indexed once
for every way of masking that many symbols, so such signatures are guaranteed to share a bucket.

The functions take ``items``: a DataFrame with a unique long ``node`` and an ``item`` struct that
contains a ``signature``. Node pairs are returned as ``source`` and ``target``.
"""

from collections.abc import Callable
from dataclasses import dataclass
from itertools import combinations

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_position,
    bit_count,
    bool_or,
    ceil,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    max_by,
    pmod,
    posexplode,
    sequence,
    shiftrightunsigned,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from turnwise.llm.expressions import let
from turnwise.llm.workspace import Workspace, find_rows_with_duplicate_keys

Condition = Callable[[Column, Column], Column]

# The low bits of a bucket id hold the chunk index.
_CHUNK_BITS = 0xFF


@dataclass(frozen=True)
class HammingIndex:
    """An index over signatures of ``chunks`` longs, each packed with symbols of ``bits`` bits.

    Pairwise comparisons in a bucket are split into tiles of about ``tile_rows`` by ``tile_rows``.
    """

    chunks: int = 16
    bits: int = 16
    errors: int = 1
    tile_rows: int = 512

    def __post_init__(self):
        if self.bits not in (8, 16, 32) or not 0 <= self.errors < 64 // self.bits:
            raise ValueError(
                "symbols have 8, 16 or 32 bits, and a chunk more symbols than errors"
            )
        if not 0 < self.chunks <= _CHUNK_BITS:
            raise ValueError(f"a signature has 1 to {_CHUNK_BITS} chunks")

    @property
    def symbols(self) -> int:
        """The number of symbols in a signature."""
        return self.chunks * 64 // self.bits

    @property
    def radius(self) -> int:
        """The maximum Hamming distance, in symbols, at which a shared bucket is guaranteed."""
        return self.chunks * (self.errors + 1) - 1

    def pack(self, values: np.ndarray) -> np.ndarray:
        """Pack the low bits of a matrix with one column per symbol into signatures."""
        return values.astype(f"<u{self.bits // 8}").view("<i8")

    def entries(self, items: DataFrame) -> DataFrame:
        """Return one row per ``node`` and ``bucket`` it is indexed under."""
        symbol_masks = [
            ((1 << self.bits) - 1) << shift for shift in range(0, 64, self.bits)
        ]
        masks = np.array(
            [sum(subset) for subset in combinations(symbol_masks, self.errors)],
            np.uint64,
        )
        chunks = items.select(
            "node", posexplode("item.signature").alias("chunk", "value")
        )
        chunks_with_masks = chunks.withColumn(
            "blank", explode(lit(masks.view(np.int64).tolist()))
        )
        masked_hash = xxhash64("blank", col("value").bitwiseOR(col("blank")))
        bucket = masked_hash.bitwiseAND(~_CHUNK_BITS).bitwiseOR(col("chunk"))
        return chunks_with_masks.select("node", bucket.alias("bucket"))

    def is_close(
        self, left: Column, right: Column, bucket: Column | None = None
    ) -> Column:
        """Check whether the Hamming distance between two items is at most ``radius``.

        If ``bucket`` is given, it must also belong to the first chunk on which the items collide,
        so the pair is not emitted again for each later chunk.
        """

        def check_distances(distances: Column) -> Column:
            within_radius = (
                aggregate(distances, lit(0), lambda acc, x: acc + x) <= self.radius
            )
            if bucket is None:
                return within_radius
            first_match = array_position(
                transform(distances, lambda d: d <= self.errors), True
            )
            return within_radius & (first_match - 1 == bucket.bitwiseAND(_CHUNK_BITS))

        return let(
            zip_with(left.signature, right.signature, self._chunk_distance),
            check_distances,
        )

    def _chunk_distance(self, left: Column, right: Column) -> Column:
        """Count the symbols that differ between two chunks.

        The high half of each symbol's XOR is ORed into its low half. Adding an all-ones mask to
        that half then sets a carry bit unless the symbols are equal.
        """
        half_bits = self.bits // 2
        low_bit_mask = sum(1 << shift for shift in range(0, 64, self.bits))
        low_half_mask = low_bit_mask * ((1 << half_bits) - 1)
        difference = left.bitwiseXOR(right)
        folded = difference.bitwiseOR(
            shiftrightunsigned(difference, half_bits)
        ).bitwiseAND(low_half_mask)
        return bit_count((folded + low_half_mask).bitwiseAND(low_bit_mask << half_bits))


def find_shared_buckets(
    workspace: Workspace, items: DataFrame, index: HammingIndex
) -> DataFrame:
    """Return ``bucket``, ``node`` and the bucket's ``pivot`` for each member of a shared bucket.

    The pivot is the member with the largest total size across its shared buckets. Among
    near-duplicates, that is the one closest to the original.
    """
    total_bucket_size = F.sum("occurrences").over(Window.partitionBy("node"))
    collisions = find_rows_with_duplicate_keys(
        workspace, index.entries(items), ["bucket"]
    )
    members = workspace.store(
        collisions.select("bucket", "node", total_bucket_size.alias("company"))
    )
    pivots = workspace.store(
        members.groupBy("bucket").agg(max_by("node", "company").alias("pivot"))
    )
    return workspace.store(members.drop("company").join(pivots, "bucket"))


def find_pivot_pairs(
    members: DataFrame, items: DataFrame, index: HammingIndex, condition: Condition
) -> DataFrame:
    """Return member-pivot pairs within the radius that satisfy ``condition`` (a few per node)."""
    endpoints = [
        least("node", "pivot").alias("source"),
        greatest("node", "pivot").alias("target"),
    ]
    left, right = col("left"), col("right")
    return (
        members.filter(col("node") != col("pivot"))
        .select(*endpoints)
        .distinct()
        .join(
            items.select(col("node").alias("source"), col("item").alias("left")),
            "source",
        )
        .join(
            items.select(col("node").alias("target"), col("item").alias("right")),
            "target",
        )
        .filter(condition(left, right) & index.is_close(left, right))
        .select("source", "target")
    )


def find_cross_group_pairs(
    workspace: Workspace,
    members: DataFrame,
    items: DataFrame,
    index: HammingIndex,
    condition: Condition,
) -> DataFrame:
    """Return the remaining cross-group pairs within the radius that satisfy ``condition``.

    ``items`` must also have a ``group`` column. Members of the pivot's group are not compared with
    each other, so a bucket of duplicates that are already in one group needs no comparisons.
    """
    grouped = workspace.store(members.join(items.select("node", "group"), "node"))
    group_stats = grouped.groupBy("bucket", "group").agg(
        count("*").alias("size"),
        bool_or(col("node") == col("pivot")).alias("has_pivot"),
    )
    bucket_stats = group_stats.groupBy("bucket").agg(
        max_by("group", "has_pivot").alias("main"),
        ceil(F.sum(when(~col("has_pivot"), col("size"))) / index.tile_rows).alias(
            "height"
        ),
        ceil(F.sum("size") / index.tile_rows).alias("width"),
        F.sum("size").alias("size"),
    )
    multi_group_buckets = workspace.store(
        bucket_stats.filter((col("height") > 0) & (col("size") > 2)).drop("size")
    )
    non_pivots = grouped.filter(col("node") != col("pivot")).drop("pivot")
    candidates = workspace.store(
        non_pivots.join(multi_group_buckets, "bucket").join(items.drop("group"), "node")
    )

    left_tiles = _assign_tiles(
        candidates.filter(col("group") != col("main")), "height", "width", "left"
    )
    right_tiles = _assign_tiles(candidates, "width", "height", "right")
    left, right = col("left"), col("right")
    is_candidate_pair = (left.group != right.group) & (
        (right.group == right.main) | (left.node < right.node)
    )
    within_radius = index.is_close(left["item"], right["item"], col("bucket"))
    return (
        left_tiles.join(right_tiles, ["bucket", "height", "width"])
        .filter(
            is_candidate_pair & condition(left["item"], right["item"]) & within_radius
        )
        .select(least(left.node, right.node), greatest(left.node, right.node))
        .toDF("source", "target")
        .distinct()
    )


def _assign_tiles(
    members: DataFrame, salt_axis: str, replicate_axis: str, alias: str
) -> DataFrame:
    """Salt each member on one axis of its bucket's tile grid and replicate it along the other."""
    return members.select(
        "bucket",
        pmod(xxhash64("node"), col(salt_axis)).alias(salt_axis),
        explode(sequence(lit(0), col(replicate_axis) - 1)).alias(replicate_axis),
        struct("node", "group", "main", "item").alias(alias),
    )
