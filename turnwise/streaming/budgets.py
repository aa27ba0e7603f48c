"""Alerts for sessions that use up their daily token budget."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    element_at,
    flatten,
    lit,
    pmod,
    sort_array,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.streaming import StreamingQuery

from turnwise.functions.times import utc_date
from turnwise.plans.interactions import filter_timestamped_session_rows
from turnwise.storage.merge_table import MergeTable
from turnwise.storage.warehouse import Warehouse
from turnwise.streaming.replay import replay
from turnwise.streaming.runner import StreamTarget

DAILY_TOKEN_BUDGET = 2_000

_SESSION_DAY_KEYS = ("session_code", "record_date")
_NUM_SALT_BUCKETS = 256


def live_budgets_table(
    warehouse: Warehouse, budget: int = DAILY_TOKEN_BUDGET
) -> MergeTable:
    """Return the table of token usage per session and UTC date, including any budget alert.

    Each row retains the day's calls up to and including the one that reaches the budget. A
    late-arriving call can only move the threshold crossing earlier, so subsequent calls can be
    discarded. Every call uses at least one token, so the array size is bounded by the budget.
    """
    merge_fn = partial(_combine_budgets, budget=budget)
    return MergeTable(warehouse, "live_token_budget", _SESSION_DAY_KEYS, merge_fn)


def get_budget_alerts(budgets_df: DataFrame) -> DataFrame:
    """Return the rows of ``live_budgets_table`` that have reached their budget."""
    return budgets_df.filter(col("request_id").isNotNull()).select(
        *_SESSION_DAY_KEYS,
        "request_id",
        "crossed_at",
        "tokens_at_crossing",
        "day_tokens",
    )


def start_budget_alerts(
    usage: DataFrame, target: StreamTarget, budget: int = DAILY_TOKEN_BUDGET
) -> StreamingQuery:
    """Upsert an alert when a session's daily tokens reach ``budget``; late data may revise it."""
    calls_df = filter_timestamped_session_rows(
        usage.filter(col("used_tokens") > 0)
    ).select(
        "session_code",
        utc_date("create_date").alias("record_date"),
        pmod(xxhash64("request_id"), _NUM_SALT_BUCKETS).alias("salt"),
        struct("create_date", "request_id", "used_tokens").alias("call"),
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Pruning per salt bucket is safe: a call over budget there is also over budget for the day.
        salted_window = Window.partitionBy(*_SESSION_DAY_KEYS, "salt").orderBy("call")
        tokens = col("call.used_tokens")
        daily_usage_df = (
            batch_df.withColumn(
                "needed", F.sum(tokens).over(salted_window) - tokens < budget
            )
            .groupBy(*_SESSION_DAY_KEYS)
            .agg(
                F.sum(tokens).alias("day_tokens"),
                collect_list(when(col("needed"), col("call"))).alias("calls"),
            )
        )
        live_budgets_table(target.warehouse, budget).merge(daily_usage_df, batch_id)

    return target.for_each_batch(calls_df, process_batch)


def _combine_budgets(rows: DataFrame, keys: Sequence[str], budget: int) -> DataFrame:
    def accumulate_usage(acc: Column, call: Column) -> Column:
        next_acc = struct(
            (acc["calls"] + 1).alias("calls"),
            (acc["tokens"] + call["used_tokens"]).alias("tokens"),
        )
        return when(acc["tokens"] < budget, next_acc).otherwise(acc)

    initial_acc = struct(lit(0).alias("calls"), lit(0).cast("long").alias("tokens"))
    daily_df = rows.groupBy(*keys).agg(
        F.sum("day_tokens").alias("day_tokens"),
        sort_array(flatten(collect_list("calls"))).alias("calls"),
    )
    budget_reached = col("spent.tokens") >= budget
    triggering_call = when(budget_reached, element_at("calls", col("spent.calls")))
    return daily_df.withColumn(
        "spent", aggregate("calls", initial_acc, accumulate_usage)
    ).select(
        *keys,
        "day_tokens",
        F.slice("calls", 1, col("spent.calls")).alias("calls"),
        triggering_call["request_id"].alias("request_id"),
        triggering_call["create_date"].alias("crossed_at"),
        when(budget_reached, col("spent.tokens")).alias("tokens_at_crossing"),
    )


def stream_token_budget_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay token usage and return one alert per session and day that reached the budget."""
    warehouse = replay(spark, data_dir, ["genai_requests_usage"], start_budget_alerts)
    return get_budget_alerts(live_budgets_table(warehouse).read())
