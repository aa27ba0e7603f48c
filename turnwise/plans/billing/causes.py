"""Cost driver analyses: top sessions, idle time, session outcomes and unbilled tokens."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    desc,
    floor,
    lag,
    lit,
    try_divide,
    unix_seconds,
    when,
)

from turnwise.functions.numbers import total
from turnwise.functions.tags import DEFAULT_TAGS, OutcomeTags, outcome
from turnwise.functions.text import normalize_name
from turnwise.functions.times import utc_date
from turnwise.operators.latest import top_per_group
from turnwise.plans.billing.activity import (
    build_activity_rows,
    read_billing_inputs,
    by_session_day,
    with_session_charges,
)
from turnwise.plans.current import get_latest_sessions
from turnwise.plans.interactions import filter_timestamped_session_rows
from turnwise.sources.tables import read_table


def get_top_billed_sessions(interactions: DataFrame, n: int = 3) -> DataFrame:
    """Return each date's top ``n`` sessions by billed seconds, with their share of its total."""
    epoch_seconds = unix_seconds("create_date")
    window = Window.partitionBy("session_code")
    line_items = (
        interactions.filter(col("create_date").isNotNull())
        .groupBy("session_code", utc_date("create_date").alias("record_date"))
        .agg(F.min(epoch_seconds).alias("first"), F.max(epoch_seconds).alias("last"))
        .withColumn(
            "billed_seconds", F.max("last").over(window) - F.min("first").over(window)
        )
    )
    order = [desc("billed_seconds"), "session_code"]
    top_sessions = top_per_group(line_items, ["record_date"], order, n, "session_rank")
    totals = line_items.groupBy("record_date").agg(
        F.sum("billed_seconds").alias("day_seconds")
    )
    share = try_divide("billed_seconds", "day_seconds").alias("share")
    return top_sessions.join(totals, "record_date").select(
        "record_date", "session_rank", "session_code", "billed_seconds", share
    )


def compute_active_time(
    interactions: DataFrame, idle_seconds: int = 1_800
) -> DataFrame:
    """Compute each session's active seconds and its billed seconds across all dates.

    A session is active between two interactions at most ``idle_seconds`` apart. Interactions are
    pre-aggregated into time buckets of that length, since no gap within a bucket can exceed it.
    """
    epoch_seconds = unix_seconds("create_date")
    day = utc_date("create_date").alias("day")
    buckets = (
        filter_timestamped_session_rows(interactions)
        .groupBy("session_code", day, floor(epoch_seconds / idle_seconds))
        .agg(F.min(epoch_seconds).alias("first"), F.max(epoch_seconds).alias("last"))
    )
    window = Window.partitionBy("session_code").orderBy("first")
    pause = col("pause")
    is_idle = col("pause") > idle_seconds
    duration = F.max("last") - F.min("first")
    return (
        buckets.withColumn("pause", col("first") - lag("last").over(window))
        .groupBy("session_code")
        .agg(
            (duration * count_distinct("day")).alias("billed_seconds"),
            (duration - total(when(is_idle, pause))).alias("active_seconds"),
            count_if(is_idle).alias("long_pauses"),
        )
    )


def cost_by_outcome(
    interactions: DataFrame,
    usage: DataFrame,
    items: DataFrame,
    tags: OutcomeTags = DEFAULT_TAGS,
) -> DataFrame:
    """Aggregate charges by channel and outcome; sessions missing from the API are ``unlisted``."""
    days = with_session_charges(
        by_session_day(build_activity_rows(interactions, usage))
    ).filter("billed")
    charge_cols = {
        "billed_seconds": "session_seconds",
        "billed_tokens": "session_tokens",
        "user_requests": "text_request",
    }
    session_totals = days.groupBy("session_code").agg(
        *[total(source_col).alias(name) for name, source_col in charge_cols.items()]
    )
    outcomes = get_latest_sessions(
        items, col("channel.name").alias("channel_name"), outcome(tags).alias("outcome")
    )
    return (
        session_totals.join(outcomes, "session_code", "left")
        .fillna({"outcome": "unlisted"})
        .groupBy("channel_name", "outcome")
        .agg(
            count("*").alias("sessions"),
            *[F.sum(name).alias(name) for name in charge_cols],
        )
    )


def unbilled_tokens(interactions: DataFrame, usage: DataFrame) -> DataFrame:
    """Aggregate model calls that match no billed session by UTC date and cause.

    The cause is ``no_session`` for a null session code, ``miswritten_session`` if the code matches
    after normalizing case and surrounding whitespace, and ``unknown_session`` otherwise.
    """
    session_code = col("session_code")
    billed_codes = (
        filter_timestamped_session_rows(interactions).select("session_code").distinct()
    )
    normalized_code = normalize_name(session_code).alias("tidy")
    normalized_lookup = billed_codes.select(
        normalized_code, lit(True).alias("near")
    ).distinct()
    cause = when(session_code.isNull(), "no_session").when(
        col("near"), "miswritten_session"
    )
    return (
        usage.groupBy("session_code", utc_date("create_date").alias("record_date"))
        .agg(count("*").alias("requests"), F.sum("used_tokens").alias("tokens"))
        .join(billed_codes, "session_code", "left_anti")
        .withColumn("tidy", normalized_code)
        .join(normalized_lookup, "tidy", "left")
        .groupBy("record_date", cause.otherwise("unknown_session").alias("cause"))
        .agg(F.sum("requests").alias("requests"), total("tokens").alias("tokens"))
    )


def billing_dominant_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each day's top three sessions by billed time, such as a long-running probe."""
    return get_top_billed_sessions(read_table(spark, data_dir, "user_interaction"))


def billing_active_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each session's billed time and its active time, which excludes gaps over 30 min."""
    return compute_active_time(read_table(spark, data_dir, "user_interaction"))


def billing_by_outcome(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return billed totals per channel for contained, handed-over and abandoned conversations."""
    items = read_table(spark, data_dir, "conversation_list")
    return cost_by_outcome(*read_billing_inputs(spark, data_dir), items)


def unbilled_token_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return unbilled token usage by day and cause."""
    return unbilled_tokens(*read_billing_inputs(spark, data_dir))
