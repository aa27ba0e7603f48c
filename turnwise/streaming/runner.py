"""Helpers for starting streaming queries and writing their output."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from turnwise.storage.warehouse import Warehouse


@dataclass(frozen=True)
class StreamTarget:
    """Output warehouse, checkpoint location and trigger interval for a streaming job.

    Without an ``interval``, such as ``"5 minutes"``, the job processes all available data and
    stops. Restarting it with the same ``checkpoint`` resumes where it left off.

    There is no limit on late data, so state store entries could never be evicted. Jobs persist
    their state in tables instead.
    """

    warehouse: Warehouse
    checkpoint: str
    interval: str | None = None

    def append_to(self, table: str, stream_df: DataFrame) -> StreamingQuery:
        """Append the stream to a table with exactly-once semantics."""
        return (
            self._writer(stream_df)
            .format("parquet")
            .toTable(self.warehouse.full_name(table))
        )

    def for_each_batch(
        self, stream_df: DataFrame, process_batch: Callable[[DataFrame, int], None]
    ) -> StreamingQuery:
        """Call ``process_batch`` with each micro-batch and its ID; a restart may retry a batch."""
        return self._writer(stream_df).foreachBatch(process_batch).start()

    def store_batch(
        self, table: str, df: DataFrame, batch_id: int, *partition_by: str
    ) -> None:
        """Write a batch idempotently: partition by batch ID so a retry overwrites its own rows."""
        batch_df = df.withColumn("batch", lit(batch_id))
        self.warehouse.replace_partitions(table, batch_df, [*partition_by, "batch"])

    def batches_before(self, table: str, batch_id: int) -> DataFrame:
        """Return the rows written by ``store_batch`` for batches before ``batch_id``."""
        return self.warehouse.read(table).filter(col("batch") < batch_id).drop("batch")

    def _writer(self, stream_df: DataFrame) -> DataStreamWriter:
        writer = stream_df.writeStream.option("checkpointLocation", self.checkpoint)
        if self.interval:
            return writer.trigger(processingTime=self.interval)
        return writer.trigger(availableNow=True)
