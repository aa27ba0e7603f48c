"""Temporary storage for an operator's intermediate tables that survives executor loss."""

import itertools
from contextlib import ExitStack

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count

from turnwise.session import overriding
from turnwise.storage.scratch import scratch_folder

# Without this, shuffle files remain until the JVM garbage-collects the plan that created them.
SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


class Workspace:
    """A new folder below ``spark.checkpoint.dir``, which is removed when the block ends.

    What is needed after the block has to be written elsewhere, with ``materialize``. Within the
    block, a step's shuffle files go as soon as its result is stored, so the executors' disks need
    room for the largest step only.
    """

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._folder = scratch_folder(spark, "work")
        self._numbers = itertools.count()
        self._settings = ExitStack()

    def __enter__(self) -> "Workspace":
        self._settings.enter_context(overriding(self._spark, SHUFFLE_CLEANUP_CONF))
        return self

    def __exit__(self, *exc_info: object) -> None:
        self._settings.close()
        path = self._spark._jvm.org.apache.hadoop.fs.Path(self._folder)
        path.getFileSystem(self._spark._jsc.hadoopConfiguration()).delete(path, True)

    def store(self, df: DataFrame) -> DataFrame:
        """Round-trip ``df`` through Parquet to truncate lineage and get accurate size stats."""
        path = f"{self._folder}/{next(self._numbers)}"
        df.write.parquet(path)
        return self._spark.read.schema(df.schema).parquet(path)


def find_rows_with_duplicate_keys(
    workspace: Workspace, df: DataFrame, keys: list[str], *aggregates: Column
) -> DataFrame:
    """Return the rows with a duplicated key, adding that key's ``occurrences`` and ``aggregates``.

    ``df`` is scanned twice. Partial aggregation reduces a hot key to one row per task before the
    shuffle. The counts are stored because Spark cannot otherwise split a skewed key in the join.
    """
    counts = df.groupBy(*keys).agg(count("*").alias("occurrences"), *aggregates)
    return df.join(workspace.store(counts.filter(col("occurrences") > 1)), keys)
