"""Audit log of date-range overwrites, used to detect dates cleared by an incomplete fetch."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit, when
from pyspark.sql.types import StructType

from turnwise.operators.writers import repartition_by_date
from turnwise.plans.ingest.runs import (
    Run,
    compute_partition_sizes,
    get_dated_items,
    list_landed_runs,
    filter_by_runs,
)
from turnwise.sources.tables import read_table
from turnwise.storage.warehouse import Warehouse

ITEMS_TABLE = "list_items"
LOG_TABLE = "list_items_replacements"

_LOG_SCHEMA = (
    "run_at timestamp, date date, min_date string, max_date string, "
    "rows_removed bigint, rows_inserted bigint, action string, run string"
)


def load_items_with_audit_log(items: DataFrame, warehouse: Warehouse) -> None:
    """Load dated list items one run at a time, logging removed and inserted row counts per date."""
    dated_items = get_dated_items(items)
    warehouse.prepare(ITEMS_TABLE, dated_items.schema, ["date"])
    warehouse.prepare(LOG_TABLE, StructType.fromDDL(_LOG_SCHEMA), ["run"])
    sizes_by_run = compute_partition_sizes(dated_items, lit(len(dated_items.columns)))
    for run in list_landed_runs([dated_items]):
        run_df = filter_by_runs(dated_items, [run])
        partition_sizes = sizes_by_run[run.label]
        log_entries = _build_log_entries(
            warehouse.read(ITEMS_TABLE), run_df, run, sorted(partition_sizes)
        )
        warehouse.replace_partitions(LOG_TABLE, log_entries, ["run"])
        repartitioned_df = repartition_by_date(
            run_df, "date", partition_sizes, "item_id"
        )
        warehouse.replace_date_range(
            ITEMS_TABLE, repartitioned_df, "date", partition_sizes
        )


def _build_log_entries(
    existing_df: DataFrame, incoming_df: DataFrame, run: Run, dates: list[date]
) -> DataFrame:
    min_date = dates[0].isoformat()
    max_date = dates[-1].isoformat()
    removed_df = existing_df.filter(col("date").between(min_date, max_date)).select(
        "date"
    )
    inserted_df = incoming_df.select("date", lit(True).alias("arriving"))
    inserted = count("arriving")
    removed = count("*") - inserted
    action = (
        when(removed == 0, "added").when(inserted == 0, "cleared").otherwise("replaced")
    )
    return (
        removed_df.unionByName(inserted_df, allowMissingColumns=True)
        .groupBy("date")
        .agg(
            removed.alias("rows_removed"),
            inserted.alias("rows_inserted"),
            action.alias("action"),
        )
        .withColumns(
            {
                "run_at": lit(run.at),
                "min_date": lit(min_date),
                "max_date": lit(max_date),
                "run": lit(run.label),
            }
        )
    )


def range_replace_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the list items removed and inserted by date-range overwrites, per run and date."""
    warehouse = Warehouse.scratch(spark)
    load_items_with_audit_log(
        read_table(spark, data_dir, "conversation_list"), warehouse
    )
    return warehouse.read(LOG_TABLE).drop("run")
