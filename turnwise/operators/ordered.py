"""Skew-tolerant window functions.

A standard window sorts each group in one task. Here, hot groups are range-partitioned into slices,
the window runs within each slice, and results are combined across slices. Slice boundaries are
sampled rows, so slices stay balanced even when many rows share a timestamp. Other groups are not
split, and without hot groups the plan is a standard window.

``keys`` and ``extra_cols`` name string or integer columns. ``order`` names non-null integer columns
that together uniquely identify a row within its group. ``rows`` is read more than once, so it
should be a scan rather than the result of a shuffle.
"""

import json
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    collect_list,
    get,
    greatest,
    lead,
    lit,
    row_number,
    sort_array,
    struct,
    to_json,
    when,
)
from pyspark.sql.types import ArrayType

from turnwise.functions.columns import nested_literal
from turnwise.operators import skew


def with_position(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str], output_col: str
) -> DataFrame:
    """Add each row's 0-based position within its group."""
    return with_preceding_sum(rows, keys, order, lit(1), output_col)


def with_preceding_sum(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    value: Column,
    output_col: str,
) -> DataFrame:
    """Add the sum of ``value`` over the preceding rows in the group, or 0 if there are none."""

    def add(partial_sum: Column, offset: Column) -> Column:
        return coalesce(partial_sum, lit(0)) + coalesce(offset, lit(0))

    return _aggregate_preceding_rows(rows, keys, order, value, output_col, F.sum, add)


def with_preceding_max(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    value: Column,
    output_col: str,
) -> DataFrame:
    """Add the maximum non-null ``value`` over the preceding rows in the group."""
    return _aggregate_preceding_rows(
        rows, keys, order, value, output_col, F.max, greatest
    )


def with_next_row(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    extra_cols: Sequence[str],
    output_col: str,
) -> DataFrame:
    """Add a struct of the next row's ``order`` and ``extra_cols``; null for a group's last row."""
    bounds = _SliceBoundaries(rows, keys, [*order, *extra_cols])
    window = Window.partitionBy(*keys, "_slice").orderBy(*order)
    next_row = coalesce(
        lead(struct(*order, *extra_cols)).over(window), bounds.row_after_slice()
    )
    return bounds.with_slice(rows).select(*rows.columns, next_row.alias(output_col))


def _aggregate_preceding_rows(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    value: Column,
    output_col: str,
    aggregate: Callable[[Column | str], Column],
    merge: Callable[[Column, Column], Column],
) -> DataFrame:
    """Aggregate ``value`` over the preceding rows; ``merge`` combines two partial aggregates."""
    bounds = _SliceBoundaries(rows, keys, order)
    if not bounds.hot.hashes:
        running_agg = aggregate(value).over(_preceding_window(keys, order))
        return rows.withColumn(output_col, merge(running_agg, lit(None)))

    slice_keys = [*keys, "_slice"]
    # One row per slice of a hot group, so the broadcast has at most two rows per boundary.
    prefix_aggs = (
        bounds.with_slice(rows.filter(bounds.hot.contains_row()))
        .groupBy(*slice_keys)
        .agg(aggregate(value).alias("_summary"))
        .select(
            *slice_keys,
            aggregate("_summary")
            .over(_preceding_window(keys, ["_slice"]))
            .alias("_carried")
        )
    )
    running_agg = aggregate(value).over(_preceding_window(slice_keys, order))
    partial_aggs = bounds.with_slice(rows).withColumn("_within", running_agg)
    return skew.null_safe_join(
        partial_aggs, broadcast(prefix_aggs), slice_keys, "left"
    ).select(*rows.columns, merge(col("_within"), col("_carried")).alias(output_col))


def _preceding_window(keys: Sequence[str], order: Sequence[str]) -> WindowSpec:
    return (
        Window.partitionBy(*keys)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )


class _SliceBoundaries:
    """Sampled boundary rows, in ascending order, that each start a new slice of a hot group."""

    def __init__(self, rows: DataFrame, keys: Sequence[str], order: Sequence[str]):
        self._group = struct(*keys)
        self._place = struct(
            skew.key_hash(keys).alias("hash"),
            self._group.alias("group"),
            struct(*order).alias("row"),
        )
        sort_keys = rows.select(self._place.alias("place"))
        self._type = ArrayType(sort_keys.schema["place"].dataType).toNullable()
        summary = skew.summarise_sample(sort_keys, self._choose)
        self._cuts = json.loads(summary[0][0]) if summary else []
        self.hot = skew.HotKeys(keys, sorted({bound["hash"] for bound in self._cuts}))

    @staticmethod
    def _choose(sample: DataFrame) -> DataFrame:
        rank = row_number().over(Window.partitionBy("place.hash").orderBy("place"))
        bounds = sample.withColumn("seen", rank).filter(
            col("seen") % skew.SAMPLES_PER_SLICE == 0
        )
        return bounds.agg(to_json(sort_array(collect_list("place"))))

    def with_slice(self, rows: DataFrame) -> DataFrame:
        """Add ``_slice``: the number of boundaries at or before the row, or 0 outside hot groups.

        A binary search computes the index one bit at a time, with one generated comparison per bit.
        """
        sort_key = when(
            self.hot.contains_row(), self._place.cast(self._type.elementType)
        )
        rows = rows.withColumns({"_place": sort_key, "_slice": lit(0)})
        for bit in reversed(range(len(self._cuts).bit_length())):
            pivots = nested_literal(
                self._cuts[2**bit - 1 :: 2 ** (bit + 1)], self._type
            )
            at_or_after_pivot = (get(pivots, "_slice") <= col("_place")).eqNullSafe(
                True
            )
            rows = rows.withColumn(
                "_slice", 2 * col("_slice") + at_or_after_pivot.cast("int")
            )
        return rows.drop("_place")

    def row_after_slice(self) -> Column:
        """Return the first row of the group's next slice, or null if there is none."""
        upper_bound = get(nested_literal(self._cuts, self._type), "_slice")
        return when(upper_bound["group"].eqNullSafe(self._group), upper_bound["row"])
