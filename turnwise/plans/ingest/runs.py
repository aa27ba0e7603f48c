"""Identify API runs, compute their lookback windows and apply them to tables in order."""

from collections import defaultdict
from collections.abc import Callable, Iterable, Sequence
from datetime import UTC, date, datetime, timedelta
from functools import partial, reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    concat_ws,
    date_sub,
    exists,
    lit,
    timestamp_add,
    timestamp_micros,
    translate,
    unix_date,
    unix_micros,
)

from turnwise.functions.columns import nested_literal
from turnwise.functions.times import LOCAL_ZONE, local_date, parse_date
from turnwise.operators.writers import (
    CONCURRENT_WRITERS_CONF,
    repartition_by_date,
    repartition_by_size,
)
from turnwise.session import overriding
from turnwise.sources.tables import read_table
from turnwise.storage.journal import Journal, Step
from turnwise.storage.scratch import materialize
from turnwise.storage.warehouse import Warehouse

LOOKBACK_DAYS = 30

_EPOCH = datetime(1970, 1, 1, tzinfo=UTC)


class Run(NamedTuple):
    """A single API fetch: its start time and a path-safe label derived from that time."""

    at: datetime
    label: str


class DatedTable(NamedTuple):
    """A table partitioned by ``date`` and the valid source ``records`` to load into it.

    ``expand`` converts one run's records to output rows. It runs after the shuffle so that only the
    compact records are shuffled. For repartitioning, ``size`` estimates the number of output values
    per record and ``key`` identifies each record. Records from ``repartition_by_run_and_date`` need
    no ``key`` and are written without another shuffle.
    """

    name: str
    records: DataFrame
    expand: Callable[[DataFrame, Run], DataFrame]
    size: Column
    key: Column | None = None


def run_label_column() -> Column:
    """Format ``run_at`` like ``20240207T090000Z``, including fractional seconds if present."""
    epoch = lit("1970-01-01").cast("timestamp_ntz")
    run_at_utc = timestamp_add("MICROSECOND", unix_micros("run_at"), epoch)
    return concat(translate(run_at_utc.cast("string"), " -:", "T"), lit("Z"))


def list_landed_runs(tables: Iterable[DataFrame]) -> list[Run]:
    """Return the runs that have rows in any of the given tables, oldest first."""
    start_times = reduce(
        DataFrame.union, [table.select("run_at") for table in tables]
    ).distinct()
    run_rows = start_times.select(unix_micros("run_at"), run_label_column()).collect()
    return sorted(
        Run(_EPOCH + timedelta(microseconds=micros), label)
        for micros, label in run_rows
    )


def filter_by_runs(df: DataFrame, runs: Iterable[Run]) -> DataFrame:
    """Return the rows that belong to the given runs."""
    return df.filter(col("run_at").isin([run.at for run in runs]))


def materialize_runs(df: DataFrame) -> DataFrame:
    """Materialize ``df`` partitioned by run, enabling partition pruning in ``filter_by_runs``."""
    with overriding(df.sparkSession, CONCURRENT_WRITERS_CONF):
        materialized_df = materialize(
            df.withColumn("run_at", unix_micros("run_at")), "run_at"
        )
    return materialized_df.withColumn("run_at", timestamp_micros("run_at"))


def get_dated_items(items: DataFrame) -> DataFrame:
    """Add the conversation start ``date`` to list items, dropping those without a valid one."""
    dated_items = items.withColumn("date", parse_date("conversation_started_at"))
    return dated_items.filter(col("date").isNotNull())


def get_pending_runs(
    journal: Journal, table: str, runs: Sequence[Run]
) -> Sequence[Run]:
    """Return the runs that still need to be applied to a table.

    All runs after the first pending one are included, because they overwrite some of its dates.
    """
    steps = [Step(run.label, table) for run in runs]
    for index, step in enumerate(steps):
        if not journal.is_finished(step, after=steps[max(index - 1, 0) : index]):
            return runs[index:]
    return []


def compute_partition_sizes(
    dated_df: DataFrame, record_size: Column
) -> defaultdict[str, dict[date, int]]:
    """Sum ``record_size`` by run label and ``date``."""
    by_date = dated_df.groupBy("run_at", "date").agg(F.sum(record_size).alias("size"))
    totals = by_date.select(run_label_column(), "date", "size")
    sizes_by_run = defaultdict(dict)
    for label, day, total in totals.collect():
        sizes_by_run[label][day] = total
    return sizes_by_run


def repartition_by_run_and_date(
    records: DataFrame, record_size: Column, key: Column
) -> DataFrame:
    """Repartition records by run and ``date`` once, for reuse by all tables derived from them.

    Records with a null date are distributed like the rest. ``records`` is scanned twice, first to
    sum ``record_size``, which must be positive.
    """
    run_id = unix_micros("run_at").cast("string")
    partition_key = concat_ws("/", run_id, col("date").cast("string"))
    size_rows = (
        records.groupBy(run_id.alias("run"), partition_key.alias("part"))
        .agg(F.sum(record_size))
        .collect()
    )
    sizes = {partition: total for _, partition, total in size_rows}
    return repartition_by_size(
        records, partition_key, sizes, key, writes=len({row.run for row in size_rows})
    )


def apply_runs(
    warehouse: Warehouse, journal: Journal, table: DatedTable, runs: Sequence[Run]
) -> None:
    """Overwrite each run's date range in order, creating the table if it does not exist."""
    name, records, expand, record_size, key = table
    if not runs:
        warehouse.prepare(name, expand(records, Run(_EPOCH, "")).schema, ["date"])
        return
    sizes_by_run = compute_partition_sizes(filter_by_runs(records, runs), record_size)

    def write_run(run: Run) -> None:
        run_df = filter_by_runs(records, [run])
        if key is not None:
            run_df = repartition_by_date(run_df, "date", sizes_by_run[run.label], key)
        warehouse.replace_date_range(
            name, expand(run_df, run), "date", sizes_by_run[run.label]
        )

    for run in runs:
        journal.perform_together([Step(run.label, name)], partial(write_run, run))


def get_run_date_ranges(dated_df: DataFrame) -> DataFrame:
    """Return the minimum and maximum ``date`` of each run."""
    return dated_df.groupBy("run_at").agg(
        F.min("date").alias("min_date"), F.max("date").alias("max_date")
    )


def drop_superseded_rows(dated_df: DataFrame) -> DataFrame:
    """Drop rows whose date falls within a later run's date range.

    This keeps the same rows as ``apply_runs`` without writing a table. ``dated_df`` is scanned
    twice, first to collect each run's date range.
    """
    run_micros = unix_micros("run_at")
    epoch_day = unix_date("date")
    ranges_df = get_run_date_ranges(dated_df).select(
        run_micros, unix_date("min_date"), unix_date("max_date")
    )
    ranges = nested_literal(ranges_df.collect(), "array<array<bigint>>")
    return dated_df.filter(
        ~exists(ranges, lambda r: (r[0] > run_micros) & epoch_day.between(r[1], r[2]))
    )


def lookback_date_range(
    days: int = LOOKBACK_DAYS, time_zone: str = LOCAL_ZONE
) -> tuple[Column, Column]:
    """Return the lookback bounds: the run's date in ``time_zone`` minus ``days``, and that date."""
    run_date = local_date("run_at", time_zone)
    return date_sub(run_date, days), run_date


def format_window_bounds(start: Column, end: Column) -> tuple[Column, Column]:
    """Format two dates as the ``window_start`` and ``window_end`` timestamps sent to the API."""
    midnight = lit("T00:00:00.000Z")
    return (
        concat(start.cast("string"), midnight).alias("window_start"),
        concat(end.cast("string"), midnight).alias("window_end"),
    )


def filter_to_lookback_window(
    items: DataFrame, days: int = LOOKBACK_DAYS, time_zone: str = LOCAL_ZONE
) -> DataFrame:
    """Return the list items dated within their run's lookback window (end exclusive)."""
    start, end = lookback_date_range(days, time_zone)
    window_items = get_dated_items(items).filter(
        (col("date") >= start) & (col("date") < end)
    )
    return window_items.select(
        "item_id", "run_at", "session_code", "date", *format_window_bounds(start, end)
    )


def lookback_window_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter each run's list items to the 30 days before its Canada/Eastern run date."""
    return filter_to_lookback_window(read_table(spark, data_dir, "conversation_list"))
