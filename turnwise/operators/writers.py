"""Repartition the rows of a date-partitioned table to balance its write tasks.

Each task should write only a few dates to avoid small files, while high-volume dates must be split
across tasks to avoid skew.
"""

import math
from collections.abc import Mapping
from datetime import date
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, pmod, xxhash64

from turnwise.functions.columns import ColumnOrName, nested_literal

VALUES_PER_WRITER = 50_000_000

_MAX_OPEN_FILES = 16

# Concurrent writers let a task keep one file open per output partition instead of sorting all its
# rows first. A task that reaches this limit falls back to sorting its remaining rows.
CONCURRENT_WRITERS_CONF = {
    "spark.sql.maxConcurrentOutputFileWriters": str(_MAX_OPEN_FILES)
}


def repartition_by_date(
    rows: DataFrame, date_col: str, sizes: Mapping[date, int], key: ColumnOrName
) -> DataFrame:
    """Apply ``repartition_by_size`` for a single write partitioned by ``date_col``."""
    sizes_by_iso_date = {day.isoformat(): size for day, size in sizes.items()}
    return repartition_by_size(
        rows, col(date_col).cast("string"), sizes_by_iso_date, key
    )


def repartition_by_size(
    rows: DataFrame,
    partition: Column,
    sizes: Mapping[str, int],
    key: ColumnOrName,
    writes: int = 1,
) -> DataFrame:
    """Repartition rows so that each task writes the same number of values.

    ``sizes`` holds the estimated value count of each output ``partition``. Partitions map to
    consecutive offset ranges of that length, and the full range is split evenly across tasks. The
    hash of ``key`` determines a row's offset within its partition. Opening files is slow, so even
    small inputs get one task per partition or core. If the output is stored in several sequential
    ``writes``, tasks are allocated for each of them.

    With skewed sizes, one task can receive so many small partitions that it would sort and spill.
    In that case their sizes are padded and more tasks are added.
    """
    names = sorted(sizes)
    total_values = max(sum(sizes.values()), 1)
    cores = rows.sparkSession.sparkContext.defaultParallelism
    base_tasks = max(
        math.ceil(total_values / VALUES_PER_WRITER), min(len(names), cores * writes)
    )
    lengths = _pad_partition_sizes(
        [sizes[name] for name in names], total_values / base_tasks
    )
    *starts, padded_total = accumulate(lengths, initial=0)
    num_tasks = max(math.ceil(base_tasks * padded_total / total_values), 1)
    ranges = {
        name: [start, length] for name, start, length in zip(names, starts, lengths)
    }
    partition_range = nested_literal(ranges, "map<string, array<bigint>>")[partition]
    offset = partition_range[0] + pmod(xxhash64(key), partition_range[1])
    assigned = rows.withColumn(
        "_writer", (offset / max(padded_total, 1) * num_tasks).cast("int")
    )
    return assigned.repartitionById(num_tasks, "_writer").drop("_writer")


def _pad_partition_sizes(sizes: list[int], share: float) -> list[int]:
    """Pad sizes as needed so that a task's ``share`` spans too few partitions to trigger a sort."""
    # Reserve two files for the partial partitions at either end of a task's range.
    limit = _MAX_OPEN_FILES - 2
    if all(
        sum(sizes[start : start + limit]) >= share
        for start in range(1, len(sizes) - limit)
    ):
        return sizes
    return [max(size, math.ceil(share / limit)) for size in sizes]
