"""Exactly-once upserts into a Parquet table."""

import json
from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, desc, lit, rank, when

from turnwise.operators.skew import key_hash
from turnwise.session import cached
from turnwise.storage.warehouse import Warehouse

Combine = Callable[[DataFrame, Sequence[str]], DataFrame]

LAYERS_PER_FOLD = 16
MAX_BROADCAST_KEYS = 5_000_000

_LAYERS_PROPERTY = "turnwise.layers"


class _LastMerge(NamedTuple):
    position: int | None
    layers: list[int]


@dataclass(frozen=True)
class MergeTable:
    """A keyed, merge-on-read table that supports upserts.

    ``combine(rows, keys)`` reduces the existing and incoming rows for each key to the rows to
    keep. It must accept its own output as input.

    Each merge writes one partition, called a layer, containing only the changed keys: their new
    rows, which supersede those in older layers, and their pre-images, flagged as ``replaced``. The
    layer is then committed through a table property, so an interrupted merge is invisible to
    readers and can be retried. Layers are compacted once enough have accumulated and the newer
    ones together are at least as large as the oldest.
    """

    warehouse: Warehouse
    name: str
    keys: Sequence[str]
    combine: Combine

    def position(self) -> int | None:
        """Return the position of the last merge, such as a batch ID or high-water mark."""
        return self._last_merge().position

    def read(self) -> DataFrame:
        """Read the table as of the last committed merge."""
        return self._unshadowed(self._rows(self._last_merge().layers))

    def merge(self, changes: DataFrame, position: int | None = None) -> None:
        """Upsert ``changes`` by key. Replaying the last ``position`` is a no-op."""
        last_merge = self._last_merge()
        if position is not None and last_merge.position is not None:
            if position == last_merge.position:
                return
            if position < last_merge.position:
                raise ValueError(
                    f"{self.name} is at position {last_merge.position} but was given {position}; "
                    "a stream with a new checkpoint needs a new table"
                )
        with cached(self.combine(changes, self.keys)) as updates:
            old = (
                self._stored_for(updates, last_merge.layers)
                if last_merge.layers
                else updates.limit(0)
            )
            new = self.combine(
                old.unionByName(updates, allowMissingColumns=True), self.keys
            )
            layer_rows = new.withColumn("replaced", lit(False)).unionByName(
                old.withColumn("replaced", lit(True)), allowMissingColumns=True
            )
            layers = self._add_layer(layer_rows, last_merge.layers, position)
        if to_compact := self._due_for_folding(layers):
            self._add_layer(
                self._folded(to_compact), layers, position, instead_of=to_compact
            )

    def subtotals(self, table: str, aggregate: Combine) -> DataFrame:
        """Incrementally maintain per-layer aggregates in ``table`` and return them all.

        To get current totals, subtract the subtotals flagged as ``replaced`` from the rest. Each
        layer is aggregated only once, so a report can refresh after every merge without
        rescanning the history.
        """
        active = set(self._last_merge().layers)
        aggregated = self._held(table)
        new_subtotals = aggregate(
            self._rows(active - aggregated), ["layer", "replaced"]
        )
        self.warehouse.replace_partitions(table, new_subtotals, ["layer"])
        self._drop(table, aggregated - active)
        return self.warehouse.read(table).drop("layer")

    def _stored_for(self, changes: DataFrame, layers: list[int]) -> DataFrame:
        """Return current rows for the changed keys. Hash collisions only add redundant keys."""
        key_hashes = changes.select(key_hash(self.keys).alias("_changed"))
        if changes.count() <= MAX_BROADCAST_KEYS:
            key_hashes = broadcast(key_hashes)
        is_changed = key_hash(self.keys) == col("_changed")
        return self._unshadowed(
            self._rows(layers).join(key_hashes, is_changed, "left_semi")
        )

    def _unshadowed(self, rows: DataFrame) -> DataFrame:
        layer_rank = rank().over(Window.partitionBy(*self.keys).orderBy(desc("layer")))
        ranked = rows.filter(~col("replaced")).withColumn("_age", layer_rank)
        return ranked.filter(col("_age") == 1).drop("_age", "layer", "replaced")

    def _due_for_folding(self, layers: list[int]) -> list[int]:
        """Return the most recent layers that are due for compaction, if any.

        There must be at least ``LAYERS_PER_FOLD`` of them, with the oldest no larger than the rest
        combined. This limits write amplification: a row is rewritten only when its layer at least
        doubles in size.
        """
        starts = range(len(layers) - LAYERS_PER_FOLD + 1)
        counts = (
            dict(self._rows(layers).groupBy("layer").count().collect())
            if starts
            else {}
        )
        sizes = [counts.get(layer, 0) for layer in layers]
        return next((layers[i:] for i in starts if sizes[i] <= sum(sizes[i + 1 :])), [])

    def _folded(self, layers: list[int]) -> DataFrame:
        """Compact ``layers`` into the rows that a single equivalent merge would have written."""
        window = Window.partitionBy(*self.keys)
        min_layer = F.min("layer").over(window)
        max_layer = F.max("layer").over(window)
        is_needed = col("layer") == when(col("replaced"), min_layer).otherwise(
            max_layer
        )
        return (
            self._rows(layers)
            .withColumn("_needed", is_needed)
            .filter("_needed")
            .drop("_needed")
        )

    def _add_layer(
        self,
        rows: DataFrame,
        layers: list[int],
        position: int | None,
        instead_of: Sequence[int] = (),
    ) -> list[int]:
        new_layer = max(layers, default=0) + 1
        self._drop(self.name, self._held(self.name) - set(layers))
        layer_rows = rows.withColumn("layer", lit(new_layer))
        self.warehouse.replace_partitions(self.name, layer_rows, ["layer"])
        layers = [layer for layer in layers if layer not in instead_of] + [new_layer]
        self.warehouse.set_properties(
            self.name, {_LAYERS_PROPERTY: json.dumps([position, layers])}
        )
        self._drop(self.name, instead_of)
        return layers

    def _last_merge(self) -> _LastMerge:
        state_json = self.warehouse.properties(self.name).get(_LAYERS_PROPERTY)
        return (
            _LastMerge(*json.loads(state_json)) if state_json else _LastMerge(None, [])
        )

    def _rows(self, layers: Collection[int]) -> DataFrame:
        return self.warehouse.read(self.name).filter(col("layer").isin(sorted(layers)))

    def _held(self, table: str) -> set[int]:
        return {
            int(partition["layer"]) for partition in self.warehouse.partitions(table)
        }

    def _drop(self, table: str, layers: Collection[int]) -> None:
        self.warehouse.drop_partitions(table, [{"layer": layer} for layer in layers])
