"""Sequence packing of document pieces using bounded-space online best-fit bin packing.

Based on Csirik and Johnson, "Bounded Space On-Line Bin Packing: Best Is Better than First" (2001).
Pieces are hash-partitioned into shards, and each shard is packed as a stream in constant memory.
"""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    crc32,
    desc,
    lit,
    monotonically_increasing_id,
    pmod,
    sort_array,
    struct,
    xxhash64,
)
from pyspark.sql.types import StructType

from turnwise.llm.arrays import run_bounds
from turnwise.llm.batches import Columns, map_batches
from turnwise.llm.token_pieces import Vocabulary, token_pieces
from turnwise.storage.scratch import materialize

_SEQUENCE_BITS = 32


class OpenBins:
    """Best-fit packer with at most ``limit`` open bins; closes the fullest when another is needed.

    Free space is tracked in a bitmask where bit ``n`` is set if some bin has ``n`` free slots. The
    best fit for a piece is the lowest set bit at or above its length.
    """

    def __init__(self, capacity: int, limit: int):
        self._capacity, self._limit = capacity, limit
        self._by_space: dict[int, list[int]] = {}
        self._spaces = self._open = self._started = 0

    def place(self, length: int) -> tuple[int, int]:
        """Assign a piece to a bin and return the bin id and the piece's offset within it."""
        if fit_mask := self._spaces >> length:
            free_space = length + _lowest_bit(fit_mask)
            bin_id = self._take(free_space)
        else:
            free_space, bin_id = self._capacity, self._started
            self._started += 1
        if free_space > length:
            if self._open == self._limit:
                self._take(_lowest_bit(self._spaces))
            self._by_space.setdefault(free_space - length, []).append(bin_id)
            self._spaces |= 1 << (free_space - length)
            self._open += 1
        return bin_id, self._capacity - free_space

    def _take(self, free_space: int) -> int:
        bin_id = self._by_space[free_space].pop()
        if not self._by_space[free_space]:
            self._spaces ^= 1 << free_space
        self._open -= 1
        return bin_id


def _lowest_bit(bits: int) -> int:
    return (bits & -bits).bit_length() - 1


def pack_documents(
    docs: DataFrame,
    vocabulary: Vocabulary,
    capacity: int = 4096,
    max_open_bins: int = 8192,
    docs_per_shard: int = 16_384,
    with_ids: bool = True,
) -> DataFrame:
    """Assign each piece from ``token_pieces`` to a sequence of at most ``capacity`` tokens.

    Only documents longer than ``capacity`` are split. Adds ``ids_crc32``, ``sequence_id`` and
    ``offset`` to the piece columns; a sequence's pieces are contiguous from offset 0. If
    ``with_ids`` is false, only the assignments are computed and no tokens are shuffled.

    Each shard is packed longest piece first, so that short pieces fill the gaps. Ties are broken by
    id and content, so the result is independent of partitioning and task retries. Null ids, null
    texts and duplicate rows are packed like any other document, and other columns are ignored.
    """
    if min(capacity, max_open_bins, docs_per_shard) < 1:
        raise ValueError("capacity, open_bins and docs_per_shard must be positive")
    pieces = token_pieces(docs, vocabulary, capacity).withColumn(
        "ids_crc32", crc32("ids")
    )
    num_shards = docs.count() // docs_per_shard + 1
    if not with_ids:
        return _assign_sequences(
            pieces.drop("ids"), num_shards, capacity, max_open_bins
        )
    # Materialize the tokens and join them back later, so packing tasks read only piece metadata.
    materialized_pieces = materialize(
        pieces.withColumn("row", monotonically_increasing_id())
    )
    assignments = _assign_sequences(
        materialized_pieces.drop("ids"), num_shards, capacity, max_open_bins
    )
    packed_pieces = assignments.join(materialized_pieces.select("row", "ids"), "row")
    return packed_pieces.select(*pieces.columns, "sequence_id", "offset")


def _assign_sequences(
    pieces: DataFrame, num_shards: int, capacity: int, max_open_bins: int
) -> DataFrame:
    """Shard and bin-pack the pieces, adding ``sequence_id`` and ``offset``."""
    key_columns = ["doc_id", "piece", "ids_crc32"]
    shard = pmod(xxhash64(*key_columns), num_shards)
    sharded_pieces = pieces.withColumn("shard", shard).repartition("shard")

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        current_shard, bins = None, None
        for batch in batches:
            shards = batch["shard"].to_numpy()
            lengths = batch["length"].to_pylist()
            assignments = []
            for start, end in pairwise(run_bounds(shards)):
                if shards[start] != current_shard:
                    current_shard = shards[start]
                    bins = OpenBins(capacity, max_open_bins)
                assignments += map(bins.place, lengths[start:end])
            bin_ids, offsets = np.array(assignments).T
            new_columns = {
                "sequence_id": (shards << _SEQUENCE_BITS) + bin_ids,
                "offset": offsets,
            }
            yield dict(zip(batch.column_names, batch.columns)) | new_columns

    output_schema = StructType(
        [*pieces.schema, *StructType.fromDDL("sequence_id long, offset long")]
    )
    sorted_pieces = sharded_pieces.sortWithinPartitions(
        "shard", desc("length"), *key_columns
    )
    return map_batches(sorted_pieces, pack_partition, output_schema)


def assemble_sequences(packed_pieces: DataFrame) -> DataFrame:
    """Concatenate pieces into one row per ``sequence_id``, with ``length``, ``ids``, ``doc_ids``
    and ``offsets``. The offsets mark the piece boundaries at which attention should be reset.
    """
    sorted_pieces = sort_array(collect_list(struct("offset", "doc_id", "ids")))
    sequences = packed_pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("length"), sorted_pieces.alias("p")
    )
    return sequences.select(
        "sequence_id",
        "length",
        aggregate("p.ids", lit(b""), lambda acc, ids: concat(acc, ids)).alias("ids"),
        col("p.doc_id").alias("doc_ids"),
        col("p.offset").alias("offsets"),
    )
