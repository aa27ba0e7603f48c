"""Exact percentiles for arbitrarily large groups."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, log2, struct, when

from turnwise.operators.skew import null_safe_join
from turnwise.storage.scratch import materialize

_BUCKETS_PER_DOUBLING = 512


def exact_percentiles(
    rows: DataFrame,
    keys: Sequence[str],
    value_col: str,
    percentiles: Mapping[str, int],
    sums: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Return one row per group with the named percentiles of the integer column ``value_col``.

    Uses the nearest-rank method: percentile p is the value at rank ``ceil(p * n / 100)`` among the
    group's n non-null values, or null if there are none. ``sums`` maps additional output columns to
    expressions summed over all rows of the group.

    To avoid sorting entire groups, values are counted in a histogram with a fixed number of narrow
    logarithmic buckets. Cumulative counts locate the bucket containing each rank, and only the
    distinct values in those buckets are sorted. ``rows`` is evaluated once.
    """
    sums = {"_count": col(value_col).isNotNull().cast("int"), **(sums or {})}
    magnitude = floor(
        log2(F.abs(col(value_col).cast("double")) + 1) * _BUCKETS_PER_DOUBLING
    )
    value_counts = materialize(
        rows.groupBy(*keys, value_col)
        .agg(*[F.sum(expr).alias(name) for name, expr in sums.items()])
        .withColumn("_band", when(col(value_col) < 0, -magnitude).otherwise(magnitude))
    )

    group_window = Window.partitionBy(*keys)
    buckets = value_counts.groupBy(*keys, "_band").agg(
        *[F.sum(name).alias(name) for name in sums]
    )
    cumulative_count = F.sum("_count").over(group_window.orderBy("_band"))
    buckets = buckets.select(
        *keys,
        "_band",
        (cumulative_count - col("_count")).alias("_below"),
        cumulative_count.alias("_through"),
        struct(*[F.sum(name).over(group_window).alias(name) for name in sums]).alias(
            "_sums"
        ),
    )

    def reaches_rank(position_col: str, percent: int) -> Column:
        return col(position_col) * 100 >= col("_sums._count") * percent

    is_target_bucket = col("_sums._count") == 0
    for percent in percentiles.values():
        is_target_bucket |= reaches_rank("_through", percent) & ~reaches_rank(
            "_below", percent
        )

    bucket_window = Window.partitionBy(*keys, "_band").orderBy(value_col)
    return (
        null_safe_join(
            value_counts,
            materialize(buckets.filter(is_target_bucket)),
            [*keys, "_band"],
        )
        .repartition(*keys)
        .withColumn("_position", col("_below") + F.sum("_count").over(bucket_window))
        .groupBy(*keys)
        .agg(
            *[
                F.min(when(reaches_rank("_position", percent), col(value_col))).alias(
                    name
                )
                for name, percent in percentiles.items()
            ],
            *[F.max(f"_sums.{name}").alias(name) for name in sums if name != "_count"],
        )
    )
