"""Archive landed rows as JSON Lines, partitioned by run, and read them back losslessly."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from turnwise.plans.ingest.runs import run_label_column
from turnwise.sources.schemas import API_TABLES
from turnwise.sources.tables import read_table
from turnwise.storage.scratch import scratch_folder

_JSON_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timeZone": "UTC",
    "encoding": "UTF-8",
    "lineSep": "\n",
}


def archive_runs(df: DataFrame, path: str) -> None:
    """Write each run's rows to ``path/run=<label>``. ``path`` must not already exist."""
    df.withColumn("run", run_label_column()).write.partitionBy("run").options(
        **_JSON_OPTIONS
    ).json(path)


def read_archive(
    spark: SparkSession, path: str, schema: StructType | None = None
) -> DataFrame:
    """Read archived rows, inferring ``schema`` if omitted. Malformed lines raise an error."""
    df = spark.read.options(mode="FAILFAST", **_JSON_OPTIONS).json(path, schema=schema)
    return df.drop("run")


def list_items_json_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the conversation list as JSON files and read it back with its nested schema."""
    path = scratch_folder(spark, "list-items")
    archive_runs(read_table(spark, data_dir, "conversation_list"), path)
    return read_archive(spark, path, API_TABLES["conversation_list"])
