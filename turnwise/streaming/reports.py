"""Incrementally maintained daily billing and call-flow reports.

A late-arriving row can affect any date in its session, so no watermark is set. Sessions are merged
into a table instead, and each report sums the daily subtotals of rows written by each merge, minus
those of the rows it replaced.
"""

from collections.abc import Sequence
from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, try_divide, when
from pyspark.sql.streaming import StreamingQuery

from turnwise.functions.tags import DEFAULT_TAGS, OutcomeTags, has_tag
from turnwise.functions.times import parse_date
from turnwise.operators.latest import latest_per_key
from turnwise.plans.billing.activity import build_activity_rows, by_session_day
from turnwise.plans.billing.report import (
    BILLING_INPUTS,
    daily_totals,
    format_billing_report,
)
from turnwise.plans.call_flow.report import FIRST_REPORT_DATE
from turnwise.plans.current import ITEM_ORDER
from turnwise.storage.merge_table import MergeTable
from turnwise.streaming.replay import replay
from turnwise.streaming.runner import StreamTarget

LIVE_BILLING_TABLE = "live_billing"
LIVE_CALL_FLOW_TABLE = "live_call_flow"


def start_billing(
    interactions: DataFrame, usage: DataFrame, target: StreamTarget
) -> StreamingQuery:
    """Update the billing report incrementally, restating earlier dates as sessions get new rows."""
    state_table = MergeTable(
        target.warehouse, "live_session_day", ["session_code"], by_session_day
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        state_table.merge(batch_df, batch_id)
        totals_df = _sum_subtotals(
            state_table.subtotals("live_billing_subtotal", daily_totals)
        )
        target.warehouse.replace_table(
            LIVE_BILLING_TABLE, format_billing_report(totals_df)
        )

    return target.for_each_batch(
        build_activity_rows(interactions, usage), process_batch
    )


def start_call_flow(
    items: DataFrame,
    target: StreamTarget,
    first_date: date = FIRST_REPORT_DATE,
    tags: OutcomeTags = DEFAULT_TAGS,
) -> StreamingQuery:
    """Update daily call-flow counts incrementally, counting only each session's latest item."""
    merge_fn = partial(latest_per_key, order=ITEM_ORDER)
    state_table = MergeTable(
        target.warehouse, "live_session_outcome", ["session_code"], merge_fn
    )
    versions_df = items.filter(col("session_code").isNotNull()).select(
        "session_code",
        *ITEM_ORDER,
        parse_date("conversation_started_at").alias("record_date"),
        has_tag(tags.agent).alias("agent"),
        has_tag(tags.contained).alias("contained"),
        has_tag(tags.requested).alias("requested"),
        "duration_in_seconds",
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        state_table.merge(batch_df, batch_id)
        counts_df = (
            _sum_subtotals(
                state_table.subtotals("live_call_flow_subtotal", _count_outcomes)
            )
            .filter((col("record_date") >= first_date) & (col("call_offered") > 0))
            .withColumn(
                "mean_seconds", try_divide(col("seconds").cast("double"), "timed")
            )
            .drop("seconds", "timed")
        )
        target.warehouse.replace_table(LIVE_CALL_FLOW_TABLE, counts_df)

    return target.for_each_batch(versions_df, process_batch)


def _count_outcomes(sessions: DataFrame, keys: Sequence[str]) -> DataFrame:
    return sessions.groupBy(*keys, "record_date").agg(
        count("*").alias("call_offered"),
        count_if("agent").alias("agent_sessions"),
        count_if("contained").alias("contained_sessions"),
        count_if("requested").alias("caller_requested"),
        count_if(~col("agent") & ~col("contained")).alias("abandoned_sessions"),
        F.sum(col("duration_in_seconds").cast("decimal(20,0)")).alias("seconds"),
        count("duration_in_seconds").alias("timed"),
    )


def _sum_subtotals(subtotals_df: DataFrame) -> DataFrame:
    def net_sum(name: str) -> Column:
        return F.sum(when(col("replaced"), -col(name)).otherwise(col(name))).alias(name)

    metric_cols = subtotals_df.drop("record_date", "replaced").columns
    return subtotals_df.groupBy("record_date").agg(*map(net_sum, metric_cols))


def stream_billing_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay interactions and token usage and return the daily billing report."""
    unused_cols = ["text", "caller_ref"]
    return replay(spark, data_dir, BILLING_INPUTS, start_billing, unused_cols).read(
        LIVE_BILLING_TABLE
    )


def stream_call_flow_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the conversation list and return the daily call-flow counts."""
    warehouse = replay(spark, data_dir, ["conversation_list"], start_call_flow)
    return warehouse.read(LIVE_CALL_FLOW_TABLE)
