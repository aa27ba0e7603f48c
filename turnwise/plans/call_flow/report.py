"""The daily call-flow report."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, when

from turnwise.functions.numbers import minutes, format_percent, rounded_ratio
from turnwise.functions.tags import DEFAULT_TAGS, OutcomeTags
from turnwise.plans.ingest.api import load_into_scratch
from turnwise.plans.ingest.tags import TAGS_TABLE
from turnwise.storage.warehouse import Warehouse

CALL_FLOW_TABLE = "report_call_flow"

FIRST_REPORT_DATE = date(2024, 2, 6)


def build_call_flow_report(
    tag_rows: DataFrame,
    first_date: date = FIRST_REPORT_DATE,
    tags: OutcomeTags = DEFAULT_TAGS,
) -> DataFrame:
    """Compute daily offered, abandoned, handed-over and contained calls and average handle time.

    ``tag_rows`` is the tags table, which is scanned once, from ``first_date`` onwards. A session
    with both outcome tags counts under both, so the derived abandoned count can be negative. On a
    date with neither tag, the outcomes are unknown and therefore null. ``by_design`` counts a
    session once per matching tag. Rows with a null session code form one session, which is excluded
    from the offered count.
    """

    def tag_indicator(tag_name: str) -> Column:
        return F.max(col("tag_name").eqNullSafe(tag_name).cast("int"))

    sessions = (
        tag_rows.filter(col("date") >= first_date)
        .groupBy(col("date").alias("record_date"), "session_code")
        .agg(
            F.max("duration_in_seconds").alias("seconds"),
            tag_indicator(tags.agent).alias("agent"),
            tag_indicator(tags.contained).alias("contained"),
            tag_indicator(tags.requested).alias("requested"),
            sum(map(tag_indicator, dict.fromkeys(tags.by_design)), lit(0)).alias(
                "by_design"
            ),
        )
    )
    has_outcomes = F.sum("agent") + F.sum("contained") > 0
    daily_totals = sessions.groupBy("record_date").agg(
        count("session_code").alias("call_offered"),
        when(has_outcomes, F.sum("agent")).alias("ivr_agent_offered"),
        when(has_outcomes, F.sum("contained")).alias("ivr_call_contained"),
        F.sum(minutes("seconds")).alias("minutes"),
        F.sum("requested").alias("caller_requested"),
        F.sum("by_design").alias("by_design"),
    )
    abandoned = (
        col("call_offered") - col("ivr_agent_offered") - col("ivr_call_contained")
    )
    return daily_totals.select(
        "record_date",
        "call_offered",
        abandoned.alias("ivr_call_abandoned"),
        format_percent(abandoned, "call_offered").alias("abandoned_pct"),
        "ivr_agent_offered",
        "ivr_call_contained",
        format_percent("ivr_call_contained", "call_offered").alias("contained_pct"),
        rounded_ratio("minutes", "call_offered").cast("double").alias("aht"),
        "caller_requested",
        "by_design",
    )


def write_call_flow_report(
    warehouse: Warehouse,
    first_date: date = FIRST_REPORT_DATE,
    tags: OutcomeTags = DEFAULT_TAGS,
) -> None:
    """Build the report from the stored tags table and overwrite the report's date range."""
    report = build_call_flow_report(warehouse.read(TAGS_TABLE), first_date, tags)
    warehouse.store_report(CALL_FLOW_TABLE, report)


def call_flow_daily_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the daily call-flow report to a scratch warehouse and return the stored result."""
    warehouse = load_into_scratch(spark, data_dir, TAGS_TABLE)
    write_call_flow_report(warehouse)
    return warehouse.read_report(CALL_FLOW_TABLE)
