"""Bot response latency metrics."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, try_divide, when

from turnwise.functions.times import SECOND_MICROS, utc_date
from turnwise.operators.ordered import with_next_row
from turnwise.operators.percentiles import exact_percentiles
from turnwise.plans.interactions import (
    INTERACTION_ORDER,
    is_from_user,
    filter_timestamped_session_rows,
)
from turnwise.sources.tables import read_table


def compute_response_latencies(interactions: DataFrame) -> DataFrame:
    """Compute the mean and exact percentiles of bot response latency per UTC date and channel.

    A user message counts as answered only if the next message in the session is from the bot.
    """
    turns = filter_timestamped_session_rows(
        interactions.filter(col("user_sent").isin(0, 1))
    )
    with_next = with_next_row(
        turns, ["session_code"], INTERACTION_ORDER, ["user_sent"], "next"
    )
    user_messages = with_next.filter(is_from_user()).select(
        utc_date("create_date").alias("record_date"),
        "channel_name",
        when(col("next.user_sent") == 0, col("next.micros") - col("micros")).alias(
            "wait"
        ),
    )
    latency_stats = exact_percentiles(
        user_messages,
        ["record_date", "channel_name"],
        "wait",
        {"p50": 50, "p95": 95},
        sums={
            "user_messages": lit(1),
            "answered": col("wait").isNotNull().cast("int"),
            "waited": col("wait").cast("double"),
        },
    )
    return latency_stats.select(
        "record_date",
        "channel_name",
        "user_messages",
        "answered",
        (try_divide("waited", "answered") / SECOND_MICROS).alias("mean_seconds"),
        (col("p50") / SECOND_MICROS).alias("p50_seconds"),
        (col("p95") / SECOND_MICROS).alias("p95_seconds"),
    )


def bot_response_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily bot latency per channel, with total and answered user message counts."""
    return compute_response_latencies(read_table(spark, data_dir, "user_interaction"))
