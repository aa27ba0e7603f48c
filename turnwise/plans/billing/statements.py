"""Logged usage compared with the usage charged under the billing rules."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    date_format,
    get,
    grouping_id,
    lit,
    when,
)

from turnwise.functions.numbers import minutes, total
from turnwise.functions.times import utc_date
from turnwise.operators.skew import salted_lookup_join
from turnwise.plans.billing.activity import (
    build_activity_rows,
    read_billing_inputs,
    by_session_day,
    with_session_charges,
)
from turnwise.plans.interactions import (
    is_from_user,
    first_in_session,
    filter_timestamped_session_rows,
    session_seconds,
)
from turnwise.sources.tables import read_table

# Statement levels in the order of Spark's grouping id for (month, channel).
_ROLLUP_LEVELS = ["month_channel", "month", "channel", "total"]


def with_session_spans(interactions: DataFrame) -> DataFrame:
    """Add session start, end and duration to each row; null session codes form one session."""
    spans = interactions.groupBy("session_code").agg(
        F.min("create_date").alias("start_date"),
        F.max("create_date").alias("end_date"),
        session_seconds().alias("duration_in_seconds"),
        minutes(session_seconds()).cast("double").alias("duration_minutes"),
    )
    return salted_lookup_join(interactions, spans, ["session_code"], "interaction_id")


def build_monthly_statement(interactions: DataFrame, usage: DataFrame) -> DataFrame:
    """Aggregate usage by month and channel, with subtotals and a grand total.

    Each session is attributed to the month and channel of its first row.
    """
    sessions = (
        filter_timestamped_session_rows(interactions)
        .groupBy("session_code")
        .agg(
            date_format(utc_date(F.min("create_date")), "yyyy-MM").alias("month"),
            first_in_session("channel_name"),
            session_seconds().alias("seconds"),
            count_if(is_from_user()).alias("requests"),
        )
    )
    session_tokens = usage.groupBy("session_code").agg(
        F.sum("used_tokens").alias("tokens")
    )
    metrics = {
        "sessions": count("*"),
        "total_seconds": total("seconds"),
        "user_requests": total("requests"),
        "used_tokens": total("tokens"),
    }
    return (
        sessions.join(session_tokens, "session_code", "left")
        .cube("month", "channel_name")
        .agg(
            get(lit(_ROLLUP_LEVELS), grouping_id().cast("int")).alias("level"),
            *[metric.alias(name) for name, metric in metrics.items()],
        )
        .filter(col("sessions") > 0)
        .select("level", "month", "channel_name", *metrics)
    )


def compute_billing_variance(interactions: DataFrame, usage: DataFrame) -> DataFrame:
    """Compare each date's billed seconds and tokens with those logged on that date."""
    session_interactions = interactions.filter(col("session_code").isNotNull())
    session_days = with_session_charges(
        by_session_day(build_activity_rows(session_interactions, usage))
    )
    is_billed = col("billed")
    return (
        session_days.filter(col("record_date").isNotNull())
        .groupBy("record_date")
        .agg(
            count_if(is_billed & (col("billed_days") > 1)).alias("multi_day_sessions"),
            total(when(is_billed, col("session_seconds"))).alias("billed_seconds"),
            total(col("last_second") - col("first_second")).alias("same_day_seconds"),
            total(when(is_billed, col("session_tokens"))).alias("billed_tokens"),
            total("tokens").alias("logged_tokens"),
        )
        .withColumn("token_gap", col("billed_tokens") - col("logged_tokens"))
    )


def interaction_session_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every interaction with the start, end and billed duration of its session."""
    interactions = read_table(spark, data_dir, "user_interaction")
    return with_session_spans(
        interactions.select("interaction_id", "session_code", "create_date")
    )


def billing_channel_month_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the monthly usage statement by channel, with subtotals and a grand total."""
    return build_monthly_statement(*read_billing_inputs(spark, data_dir))


def billing_rule_variance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily variance between billed and logged usage."""
    return compute_billing_variance(*read_billing_inputs(spark, data_dir))
