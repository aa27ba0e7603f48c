"""Select the latest row per key or the top N rows per group."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, first, max_by, struct, try_divide

from turnwise.functions.columns import ColumnOrName


def latest_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Deduplicate by ``keys``, keeping the row with the greatest ``order`` values.

    Uses an aggregation, so each task shuffles one row per key regardless of the duplicate count.
    """
    value_cols = [column for column in rows.columns if column not in keys]
    latest = max_by(struct(*value_cols), struct(*order)).alias("_newest")
    return rows.groupBy(*keys).agg(latest).select(*keys, "_newest.*")


def top_per_group(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[ColumnOrName],
    n: int,
    rank_col: str,
) -> DataFrame:
    """Return the top ``n`` rows of each group, with a 1-based rank in ``rank_col``.

    When ``n`` is below ``spark.sql.optimizer.windowGroupLimitThreshold``, Spark limits each group
    in every task before the shuffle, so no single task receives an entire large group.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return rows.withColumn(rank_col, row_number).filter(col(rank_col) <= n)


def top_with_share(
    rows: DataFrame, group_col: str, item_col: str, measure: str, n: int, rank_col: str
) -> DataFrame:
    """Return each group's top ``n`` items by ``measure``, with their ``share`` of the group total.

    Each group must include a subtotal row with a null ``item_col``, as produced by grouping sets.
    That row is ranked ahead of the items, which avoids a second pass and a join.
    """
    order = [col(item_col).isNotNull(), desc(measure), item_col]
    top = top_per_group(rows, [group_col], order, n + 1, rank_col)
    total = first(measure).over(Window.partitionBy(group_col).orderBy(rank_col))
    shares = top.withColumns(
        {"share": try_divide(measure, total), rank_col: col(rank_col) - 1}
    )
    return shares.filter(col(rank_col) > 0)
