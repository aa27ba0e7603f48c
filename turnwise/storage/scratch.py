"""Scratch files on the cluster's shared storage, where they survive executor loss."""

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

_CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``.

    Where that is unset, a local session gets a temporary folder. A cluster has to name one,
    because its machines do not see each other's disks.
    """
    path = (
        spark.conf.get(_CHECKPOINT_DIR_KEY, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not path:
        if spark.sparkContext.master.split("[")[0] != "local":
            raise RuntimeError(
                f"set {_CHECKPOINT_DIR_KEY} to a folder that all executors can reach"
            )
        path = tempfile.mkdtemp(prefix="turnwise-")
        spark.sparkContext.setCheckpointDir(path)
    return path.rstrip("/")


def scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared directory."""
    return f"{shared_folder(spark)}/turnwise/{prefix}-{uuid.uuid4().hex}"


def materialize(df: DataFrame, partition_by: str | None = None) -> DataFrame:
    """Write ``df`` to the shared directory as Parquet and read it back.

    This truncates the lineage like ``checkpoint()``, and also gives downstream steps column
    pruning and accurate size statistics for join planning.
    """
    spark = df.sparkSession
    path = scratch_folder(spark, "rows")
    df.write.parquet(path, partitionBy=partition_by)
    return spark.read.schema(df.schema).parquet(path)
