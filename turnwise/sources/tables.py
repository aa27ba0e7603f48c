"""Readers for Parquet input tables, each stored as a ``<table>.parquet`` file or directory."""

from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from turnwise.sources.schemas import DATABASE_TABLES, TABLES, id_column


class Source(Protocol):
    """Interface that ingest jobs use to read their input tables."""

    def read(self, table: str, above: int | None = None) -> DataFrame:
        """Read an input table, optionally filtered to IDs greater than ``above``."""


def table_path(data_dir: str, table: str) -> str:
    """Return the path of an input table under ``data_dir``."""
    return f"{data_dir}/{table}.parquet"


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return spark.read.schema(TABLES[table]).parquet(table_path(data_dir, table))


def create_if_missing(spark: SparkSession, path: str, schema: StructType) -> None:
    """Ensure that ``path`` is a readable Parquet dataset by appending an empty DataFrame."""
    spark.createDataFrame([], schema).limit(0).write.mode("append").parquet(path)


def stream_table(
    spark: SparkSession, path: str, table: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream the Parquet files that arrive at ``path``, using the table's declared schema."""
    reader = spark.readStream.schema(TABLES[table])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(path)


@dataclass(frozen=True)
class ParquetSource:
    """A source backed by a directory of Parquet tables.

    Database exports are read with their inferred schemas, as they would be from the database
    itself. Landed API tables are read with their declared schemas.
    """

    spark: SparkSession
    data_dir: str

    def read(self, table: str, above: int | None = None) -> DataFrame:
        """Read an input table, optionally filtered to IDs greater than ``above``."""
        if table not in DATABASE_TABLES:
            df = read_table(self.spark, self.data_dir, table)
        else:
            df = self.spark.read.parquet(table_path(self.data_dir, table))
        return df if above is None else df.filter(df[id_column(table)] > above)


@dataclass(frozen=True)
class FilteredSource:
    """A source filtered by a SQL predicate, e.g. to reproduce an earlier nightly snapshot."""

    source: Source
    condition: str

    def read(self, table: str, above: int | None = None) -> DataFrame:
        """Read a table's matching rows, optionally filtered to IDs greater than ``above``."""
        return self.source.read(table, above).filter(self.condition)
