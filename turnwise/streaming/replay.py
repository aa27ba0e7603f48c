"""Replay historical data through a streaming job."""

from collections.abc import Callable, Collection, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from turnwise.operators.id_ranges import id_ranges
from turnwise.session import run_in_parallel
from turnwise.sources.schemas import id_column
from turnwise.sources.tables import read_table, stream_table
from turnwise.storage.scratch import scratch_folder
from turnwise.storage.warehouse import Warehouse
from turnwise.streaming.runner import StreamTarget

NUM_REPLAY_BATCHES = 3


def replay(
    spark: SparkSession,
    data_dir: str,
    tables: Sequence[str],
    start_query: Callable[..., StreamingQuery],
    unused: Collection[str] = (),
) -> Warehouse:
    """Replay entire source tables through a streaming job and return the output warehouse.

    Rows arrive in several batches, unchanged except that the ``unused`` columns are dropped. For
    each batch, ``start_query(*streams, target)`` resumes the job from its checkpoint and it
    processes all available data, simulating a scheduled run.
    """
    target = StreamTarget(Warehouse.scratch(spark), scratch_folder(spark, "checkpoint"))
    tasks = [
        partial(_build_replay_streams, spark, data_dir, table, unused)
        for table in tables
    ]
    for streams in zip(*run_in_parallel(spark, tasks)):
        start_query(
            *[stream.drop(*unused) for stream in streams], target
        ).awaitTermination()
    return target.warehouse


def _build_replay_streams(
    spark: SparkSession, data_dir: str, table: str, unused: Collection[str]
) -> list[DataFrame]:
    """Return one streaming DataFrame per run, covering the files available to that run.

    The table is split into directories by ID range, and each run includes one more directory.
    """
    df = read_table(spark, data_dir, table).drop(*unused)
    staging_dir = scratch_folder(spark, "inbox")

    def write_batch(batch_index: int, id_filter: str) -> None:
        df.filter(id_filter).write.parquet(f"{staging_dir}/{batch_index}")

    id_filters = id_ranges(df, id_column(table), NUM_REPLAY_BATCHES)
    run_in_parallel(
        spark,
        [partial(write_batch, i, id_filter) for i, id_filter in enumerate(id_filters)],
    )
    return [
        stream_table(spark, f"{staging_dir}/[0-{i}]", table)
        for i in range(NUM_REPLAY_BATCHES)
    ]
