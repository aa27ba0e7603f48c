"""Daily session activity, the base aggregate for all billing calculations.

Interactions and token usage are unioned and aggregated together, so billing needs no join and reads
each source once. Sessions of any size are reduced to one row per date before session-level windows.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, unix_seconds

from turnwise.functions.numbers import minutes, rounded_ratio, total
from turnwise.functions.times import utc_date
from turnwise.plans.interactions import is_from_user
from turnwise.sources.tables import read_table


def build_activity_rows(
    interactions: DataFrame, usage: DataFrame, *extra_cols: str
) -> DataFrame:
    """Union timestamped interactions with token usage rows that have a session code.

    Supports batch and streaming. ``extra_cols`` names additional interaction columns to keep.
    """
    epoch_seconds = unix_seconds("create_date")
    messages = interactions.filter(col("create_date").isNotNull()).select(
        "session_code",
        utc_date("create_date").alias("record_date"),
        epoch_seconds.alias("first_second"),
        epoch_seconds.alias("last_second"),
        is_from_user().cast("long").alias("text_request"),
        *extra_cols,
    )
    model_calls = usage.filter(col("session_code").isNotNull()).select(
        "session_code",
        utc_date("create_date").alias("record_date"),
        col("used_tokens").cast("long").alias("tokens"),
        col("used_tokens").isNotNull().cast("long").alias("token_rows"),
    )
    return messages.unionByName(model_calls, allowMissingColumns=True)


def by_session_day(
    rows: DataFrame, keys: Sequence[str] = ("session_code",)
) -> DataFrame:
    """Aggregate the output of ``build_activity_rows`` or of this function by session and date."""
    return rows.groupBy(*keys, "record_date").agg(
        F.min("first_second").alias("first_second"),
        F.max("last_second").alias("last_second"),
        total("text_request").alias("text_request"),
        total("tokens").alias("tokens"),
        total("token_rows").alias("token_rows"),
    )


def with_session_charges(
    session_days: DataFrame, keys: Sequence[str] = ()
) -> DataFrame:
    """Add the session's charges for each date on which it has interactions.

    Each date is charged the full session duration, even for multi-day sessions, and the rounded
    mean of all the session's token counts. ``billed`` is false for dates with only token usage.
    Additional ``keys`` distinguish versions of a session.
    """
    window = Window.partitionBy("session_code", *keys)
    duration_seconds = F.max("last_second").over(window) - F.min("first_second").over(
        window
    )
    tokens = F.sum("tokens").over(window)
    token_rows = F.sum("token_rows").over(window)
    return session_days.withColumns(
        {
            "billed": col("first_second").isNotNull(),
            "billed_days": count("first_second").over(window),
            "session_seconds": duration_seconds,
            "session_tokens": rounded_ratio(tokens, token_rows, digits=0).cast("long"),
        }
    )


def build_line_items(interactions: DataFrame, usage: DataFrame) -> DataFrame:
    """Build one line item per session and date. Summing them by date gives the daily report."""
    charges = with_session_charges(
        by_session_day(build_activity_rows(interactions, usage))
    )
    return charges.filter("billed").select(
        "record_date",
        "session_code",
        minutes("session_seconds").cast("double").alias("duration_minutes"),
        col("session_tokens").cast("double").alias("token_usage"),
        "text_request",
        "billed_days",
    )


def read_billing_inputs(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Read the interaction and token usage tables from ``data_dir``."""
    return (
        read_table(spark, data_dir, "user_interaction"),
        read_table(spark, data_dir, "genai_requests_usage"),
    )


def billing_session_day_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the itemised bill, with one line item per session and day."""
    return build_line_items(*read_billing_inputs(spark, data_dir))
