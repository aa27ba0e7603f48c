"""Copy the bot's four database tables as full snapshots or incremental loads."""

from collections.abc import Collection
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit

from turnwise.functions.text import strip_markup
from turnwise.operators.id_ranges import id_ranges
from turnwise.session import run_in_parallel
from turnwise.sources.schemas import DATABASE_TABLES, id_column
from turnwise.sources.tables import FilteredSource, ParquetSource, Source
from turnwise.storage.warehouse import Warehouse

# Append-only source tables.
LOGS = ("user_interaction", "genai_requests_usage", "tag_use")

REPLAYED_NIGHTS = 3

_HIGH_WATERMARK_PROPERTY = "turnwise.highest_id"
_SNAPSHOT = "snapshot"


def with_clean_text(interactions: DataFrame) -> DataFrame:
    """Strip markup from ``text``, preserving the raw message in ``text_original``."""
    renamed_df = interactions.withColumnRenamed("text", "text_original")
    return renamed_df.withColumn("text", strip_markup("text_original"))


def copy_table(
    source: Source, warehouse: Warehouse, table: str, top_up: bool = False
) -> None:
    """Overwrite a table's data and schema, or load a log table incrementally if ``top_up``."""
    if top_up and table in LOGS:
        append_new_rows(
            source.read(table, above=get_high_watermark(warehouse, table)),
            warehouse,
            table,
        )
    else:
        warehouse.replace_table(table, _prepare_for_storage(source.read(table), table))


def get_high_watermark(warehouse: Warehouse, table: str) -> int | None:
    """Return the highest id loaded into a log table, or None if no rows have been loaded."""
    warehouse.finish_replacement(table)
    if watermark := warehouse.properties(table).get(_HIGH_WATERMARK_PROPERTY):
        return int(watermark)
    if not warehouse.exists(table):
        return None
    snapshot = warehouse.read(table)
    if "copied_after" in snapshot.columns:
        snapshot = snapshot.filter(col("copied_after") == _SNAPSHOT)
    return snapshot.agg(F.max(id_column(table))).first()[0]


def append_new_rows(source_df: DataFrame, warehouse: Warehouse, table: str) -> None:
    """Append the rows of ``source_df`` whose ids are above the high watermark.

    The rows go to a partition named after the watermark, so a failed incremental load is
    overwritten by the next one. An existing full snapshot is first rewritten as a single partition.
    """
    watermark = get_high_watermark(warehouse, table)
    stored_columns = warehouse.schema(table).names
    if stored_columns and "copied_after" not in stored_columns:
        snapshot = warehouse.read(table).withColumn("copied_after", lit(_SNAPSHOT))
        warehouse.replace_table(table, snapshot, ["copied_after"])
    new_rows = (
        source_df
        if watermark is None
        else source_df.filter(col(id_column(table)) > watermark)
    )
    partition_value = lit("start" if watermark is None else str(watermark))
    output_df = _prepare_for_storage(new_rows, table).withColumn(
        "copied_after", partition_value
    )
    warehouse.replace_partitions(table, output_df, ["copied_after"])
    written_df = warehouse.read(table).filter(col("copied_after") == partition_value)
    max_id = written_df.agg(F.max(id_column(table))).first()[0]
    if max_id is not None:
        warehouse.set_properties(table, {_HIGH_WATERMARK_PROPERTY: max_id})


def _prepare_for_storage(df: DataFrame, table: str) -> DataFrame:
    return with_clean_text(df) if table == "user_interaction" else df


def copy_database(
    source: Source,
    warehouse: Warehouse,
    tables: Collection[str] = tuple(DATABASE_TABLES),
    top_up: bool = False,
) -> None:
    """Copy ``tables`` in parallel from the database or its exported files."""
    copy_tasks = [
        partial(copy_table, source, warehouse, table, top_up) for table in tables
    ]
    run_in_parallel(warehouse.spark, copy_tasks)


def summarise_snapshots(warehouse: Warehouse) -> DataFrame:
    """Return each snapshot's row and column counts, id range and null ``create_date`` count."""

    def summarise_table(table: str) -> DataFrame:
        df = warehouse.read(table)
        return df.agg(
            lit(table).alias("table_name"),
            count("*").alias("row_count"),
            lit(len(df.columns)).alias("column_count"),
            F.min(id_column(table)).alias("min_id"),
            F.max(id_column(table)).alias("max_id"),
            count_if(col("create_date").isNull()).alias("undated_rows"),
        )

    return reduce(DataFrame.union, map(summarise_table, DATABASE_TABLES))


def copy_into_scratch(spark: SparkSession, data_dir: str, *tables: str) -> Warehouse:
    """Copy the given tables from ``data_dir`` into a new scratch warehouse."""
    warehouse = Warehouse.scratch(spark)
    copy_database(ParquetSource(spark, data_dir), warehouse, tables)
    return warehouse


def database_snapshot_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Snapshot all four database tables and return summary statistics for each."""
    return summarise_snapshots(copy_into_scratch(spark, data_dir, *DATABASE_TABLES))


def interaction_clean_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a snapshot of the interactions with both raw and markup-free text."""
    return copy_into_scratch(spark, data_dir, "user_interaction").read(
        "user_interaction"
    )


def interaction_incremental_copy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the cleaned interactions table by simulating nightly incremental loads."""
    warehouse = Warehouse.scratch(spark)
    table = "user_interaction"
    source = ParquetSource(spark, data_dir)
    predicates = []
    for predicate in id_ranges(source.read(table), id_column(table), REPLAYED_NIGHTS):
        predicates.append(predicate)
        copy_table(
            FilteredSource(source, " OR ".join(predicates)),
            warehouse,
            table,
            top_up=True,
        )
    return warehouse.read(table).drop("copied_after")


def token_usage_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a snapshot of the LLM usage log."""
    return copy_into_scratch(spark, data_dir, "genai_requests_usage").read(
        "genai_requests_usage"
    )


def tag_catalog_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a snapshot of the tag definitions."""
    return copy_into_scratch(spark, data_dir, "tag_catalog").read("tag_catalog")


def tag_use_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a snapshot of the log of tags applied to sessions."""
    return copy_into_scratch(spark, data_dir, "tag_use").read("tag_use")
