"""Correct the stored billing report for late-arriving interactions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, struct, unix_micros

from turnwise.functions.times import HOUR_MICROS
from turnwise.operators.ordered import with_preceding_max
from turnwise.plans.billing.activity import (
    build_activity_rows,
    read_billing_inputs,
    by_session_day,
)
from turnwise.plans.billing.report import (
    BILLING_TABLE,
    BILLING_METRICS,
    daily_totals,
    format_billing_report,
)
from turnwise.storage.scratch import materialize
from turnwise.storage.warehouse import Warehouse

CORRECTIONS_TABLE = "report_billing_corrections"

_OLD_METRIC_COLUMNS = {metric: f"old_{metric}" for metric in BILLING_METRICS}


def flag_late_arrivals(
    interactions: DataFrame, grace_micros: int = HOUR_MICROS
) -> DataFrame:
    """Return timestamped interactions with a ``late`` flag.

    A row is late if it lags the maximum event time of earlier arrivals by over ``grace_micros``.
    """
    timestamped = interactions.filter(col("create_date").isNotNull())
    event_time = unix_micros("create_date")
    with_max = with_preceding_max(
        timestamped, [], ["interaction_id"], event_time, "newest_before"
    )
    is_late = (col("newest_before") - event_time > grace_micros).eqNullSafe(True)
    return with_max.withColumn("late", is_late).drop("newest_before")


def correct_billing_report(warehouse: Warehouse, report: DataFrame) -> None:
    """Overwrite only the stored report's date partitions that are new or changed in ``report``.

    The old and new metrics for every date are written to the corrections table.
    """
    existing = warehouse.read(BILLING_TABLE).select("record_date", *BILLING_METRICS)
    is_unchanged = struct(*BILLING_METRICS).eqNullSafe(
        struct(*_OLD_METRIC_COLUMNS.values())
    )
    compared = report.join(
        existing.withColumnsRenamed(_OLD_METRIC_COLUMNS), "record_date", "left"
    )
    warehouse.replace_table(
        CORRECTIONS_TABLE, compared.withColumn("changed", ~is_unchanged)
    )
    changed = (
        warehouse.read(CORRECTIONS_TABLE).filter("changed").select(*report.columns)
    )
    num_tasks = warehouse.spark.sparkContext.defaultParallelism
    warehouse.replace_partitions(
        BILLING_TABLE, changed.repartition(num_tasks), ["record_date"]
    )


def write_and_correct_billing_report(
    interactions: DataFrame, usage: DataFrame, warehouse: Warehouse
) -> None:
    """Write the report from on-time interactions, then correct it for late arrivals.

    Both versions come from one pass over the sources that aggregates late activity separately.
    """
    rows = build_activity_rows(flag_late_arrivals(interactions), usage, "late")
    activity = materialize(
        by_session_day(rows.fillna({"late": False}), ["session_code", "late"])
    )
    on_time = activity.filter(~col("late"))
    warehouse.store_report(BILLING_TABLE, format_billing_report(daily_totals(on_time)))
    correct_billing_report(
        warehouse, format_billing_report(daily_totals(by_session_day(activity)))
    )


def billing_late_row_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily billing metrics before and after including late-arriving interactions."""
    warehouse = Warehouse.scratch(spark)
    write_and_correct_billing_report(*read_billing_inputs(spark, data_dir), warehouse)
    corrections = warehouse.read(CORRECTIONS_TABLE)
    return corrections.select(
        "record_date", *BILLING_METRICS, *_OLD_METRIC_COLUMNS.values(), "changed"
    )
