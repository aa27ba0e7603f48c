"""Split sessions into visits at inactivity gaps to separate active time from idle time."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, pmod, unix_micros
from pyspark.sql.streaming import StreamingQuery

from turnwise.functions.numbers import total
from turnwise.functions.times import MINUTE_MICROS
from turnwise.plans.interactions import is_from_user, filter_timestamped_session_rows
from turnwise.storage.merge_table import MergeTable
from turnwise.storage.warehouse import Warehouse
from turnwise.streaming.replay import replay
from turnwise.streaming.runner import StreamTarget

IDLE_TIMEOUT_MINUTES = 30


def get_live_visits_table(
    warehouse: Warehouse, idle_minutes: int = IDLE_TIMEOUT_MINUTES
) -> MergeTable:
    """Return the table of visits, including those still open."""
    merge_fn = partial(_merge_session_intervals, gap=idle_minutes * MINUTE_MICROS)
    return MergeTable(warehouse, "live_visit", ["session_code"], merge_fn)


def start_visits(
    interactions: DataFrame,
    target: StreamTarget,
    idle_minutes: int = IDLE_TIMEOUT_MINUTES,
) -> StreamingQuery:
    """Update visits incrementally. An arbitrarily late row may merge two existing visits.

    Spark's session windows would drop such rows and sort a whole session in one task. Instead, each
    batch is pre-aggregated to one interval per session and tumbling window of ``idle_minutes``,
    within which no gap can exceed the timeout. These few intervals are merged with stored visits.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        window_start = col("micros") - pmod("micros", idle_minutes * MINUTE_MICROS)
        windowed_df = batch_df.select(
            "session_code",
            window_start.alias("period"),
            col("create_date").alias("visit_start"),
            col("create_date").alias("visit_end"),
            lit(1).alias("interactions"),
            is_from_user().cast("int").alias("user_requests"),
        )
        intervals_df = (
            windowed_df.groupBy("session_code", "period")
            .agg(*_build_visit_aggregations())
            .drop("period")
        )
        get_live_visits_table(target.warehouse, idle_minutes).merge(
            intervals_df, batch_id
        )

    events_df = filter_timestamped_session_rows(interactions).select(
        "session_code", "create_date", "micros", "user_sent"
    )
    return target.for_each_batch(events_df, process_batch)


def _merge_session_intervals(
    stretches: DataFrame, keys: Sequence[str], gap: int
) -> DataFrame:
    """Merge a session's intervals that overlap or are at most ``gap`` microseconds apart."""
    window = Window.partitionBy(*keys).orderBy("visit_start")
    prev_max_end = F.max("visit_end").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        stretches.withColumn(
            "pause", unix_micros("visit_start") - unix_micros(prev_max_end)
        )
        .withColumn("visit", count_if(col("pause") > gap).over(window))
        .groupBy(*keys, "visit")
        .agg(*_build_visit_aggregations())
        .drop("visit")
    )


def _build_visit_aggregations() -> list[Column]:
    return [
        F.min("visit_start").alias("visit_start"),
        F.max("visit_end").alias("visit_end"),
        total("interactions").alias("interactions"),
        total("user_requests").alias("user_requests"),
    ]


def stream_idle_gap_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the interaction log and return each session's visits, split at gaps over 30 minutes."""
    unused_cols = ["text", "caller_ref"]
    return get_live_visits_table(
        replay(spark, data_dir, ["user_interaction"], start_visits, unused_cols)
    ).read()
