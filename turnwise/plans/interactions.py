"""Session-level helpers for the database's interaction log."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count_distinct,
    lit,
    map_from_entries,
    min_by,
    struct,
    try_element_at,
    unix_micros,
)

from turnwise.functions.times import seconds_between, utc_date

INTERACTION_ORDER = ("micros", "interaction_id")


def is_from_user() -> Column:
    """Return whether an interaction was sent by the user rather than the bot."""
    return col("user_sent") == 1


def filter_timestamped_session_rows(df: DataFrame) -> DataFrame:
    """Keep log rows with a session code and a timestamp, adding the timestamp as ``micros``."""
    is_valid = col("session_code").isNotNull() & col("create_date").isNotNull()
    return df.filter(is_valid).withColumn("micros", unix_micros("create_date"))


def first_in_session(column: str) -> Column:
    """Return an aggregate for the value of ``column`` in a session's first interaction.

    Expects rows from ``filter_timestamped_session_rows``.
    """
    return min_by(column, struct(*INTERACTION_ORDER)).alias(column)


def session_seconds() -> Column:
    """Return an aggregate for the whole seconds between the first and last interactions."""
    return seconds_between(F.min("create_date"), F.max("create_date"))


def count_daily_sessions(interactions: DataFrame) -> DataFrame:
    """Count distinct ``sessions`` per channel and UTC date, excluding null channel names."""
    return (
        filter_timestamped_session_rows(interactions)
        .filter(col("channel_name").isNotNull())
        .groupBy("channel_name", utc_date("create_date").alias("record_date"))
        .agg(count_distinct("session_code").alias("sessions"))
    )


def build_daily_volume_maps(volumes: DataFrame) -> DataFrame:
    """Aggregate ``count_daily_sessions`` output into one date-to-session-count map per channel."""
    entries = collect_list(struct("record_date", "sessions"))
    return volumes.groupBy("channel_name").agg(
        map_from_entries(entries).alias("calendar")
    )


def lookup_daily_volume(day: Column) -> Column:
    """Look up a date's session count in the channel's ``calendar`` map, defaulting to 0."""
    return coalesce(try_element_at("calendar", day), lit(0))
