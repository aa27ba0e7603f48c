"""The daily billing report."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, nullif

from turnwise.functions.numbers import minutes, rounded_ratio
from turnwise.plans.billing.activity import (
    build_activity_rows,
    by_session_day,
    with_session_charges,
)
from turnwise.sources.tables import table_path
from turnwise.storage.warehouse import Warehouse

BILLING_TABLE = "report_billing"
BILLING_INPUTS = ("user_interaction", "genai_requests_usage")

BILLING_METRICS = (
    "total_duration_minutes",
    "token_usage",
    "conversation_count",
    "text_request",
)


def daily_totals(session_days: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Compute exact ``BILLING_METRICS`` per date. Totals are additive across disjoint session sets.

    Interactions with a null session code are billed as one session but excluded from the count.
    """
    line_items = with_session_charges(session_days, keys).filter("billed")
    return line_items.groupBy(*keys, "record_date").agg(
        F.sum(minutes("session_seconds")).alias("total_duration_minutes"),
        F.sum("session_tokens").alias("token_usage"),
        count("session_code").alias("conversation_count"),
        F.sum("text_request").alias("text_request"),
    )


def format_billing_report(totals: DataFrame) -> DataFrame:
    """Format ``daily_totals`` output as the report, adding per-conversation averages."""
    requests = nullif(col("text_request"), lit(0))
    metrics_to_average = {
        "duration_average": col("total_duration_minutes"),
        "text_request_average": requests,
    }
    return totals.select(
        "record_date",
        col("total_duration_minutes").cast("double"),
        col("token_usage").cast("double"),
        "conversation_count",
        requests.alias("text_request"),
        *[
            rounded_ratio(metric, "conversation_count").cast("double").alias(name)
            for name, metric in metrics_to_average.items()
        ],
    )


def build_billing_report(interactions: DataFrame, usage: DataFrame) -> DataFrame:
    """Compute conversation minutes, tokens, conversations and user requests per UTC date."""
    return format_billing_report(
        daily_totals(by_session_day(build_activity_rows(interactions, usage)))
    )


def write_billing_report(warehouse: Warehouse) -> None:
    """Build the report from the replicated database tables and overwrite its date range."""
    warehouse.store_report(
        BILLING_TABLE, build_billing_report(*map(warehouse.read, BILLING_INPUTS))
    )


def billing_daily_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the billing report: minutes, tokens, conversations and requests per day."""
    warehouse = Warehouse.scratch(spark)
    for table in BILLING_INPUTS:
        warehouse.attach(table, table_path(data_dir, table))
    write_billing_report(warehouse)
    return warehouse.read_report(BILLING_TABLE)
