"""LLM token usage attribution and outlier detection."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lit,
    struct,
    try_divide,
    unix_micros,
    when,
)

from turnwise.functions.times import SECOND_MICROS
from turnwise.operators.ordered import with_preceding_max
from turnwise.operators.percentiles import exact_percentiles
from turnwise.operators.skew import null_safe_join
from turnwise.plans.billing.activity import read_billing_inputs
from turnwise.plans.interactions import is_from_user, filter_timestamped_session_rows
from turnwise.sources.tables import read_table
from turnwise.storage.scratch import materialize

_MIN_TIMESTAMP_MICROS = -(2**63)


def attribute_requests(interactions: DataFrame, usage: DataFrame) -> DataFrame:
    """Match each LLM call to the session's latest user message at or before the call.

    This as-of join unions messages and calls into one timeline and forward-fills the latest
    message, so the cost scales with a session's rows rather than its message-call pairs.
    """
    messages = filter_timestamped_session_rows(
        interactions.filter(is_from_user())
    ).select(
        "session_code",
        "micros",
        lit(0).alias("is_call"),
        col("interaction_id").alias("id"),
    )
    calls = usage.select(
        "session_code",
        coalesce(unix_micros("create_date"), lit(_MIN_TIMESTAMP_MICROS)).alias(
            "micros"
        ),
        lit(1).alias("is_call"),
        col("request_id").alias("id"),
        "used_tokens",
    )
    timeline = with_preceding_max(
        messages.unionByName(calls, allowMissingColumns=True),
        ["session_code"],
        ["micros", "is_call", "id"],
        when(col("is_call") == 0, struct("micros", "id")),
        "message",
    )
    return timeline.filter(col("is_call") == 1).select(
        col("id").alias("request_id"),
        "session_code",
        "used_tokens",
        col("message.id").alias("interaction_id"),
        ((col("micros") - col("message.micros")) / SECOND_MICROS).alias(
            "delay_seconds"
        ),
    )


def find_token_outliers(usage: DataFrame, iqr_multiplier: int = 3) -> DataFrame:
    """Find sessions whose token total for a feature exceeds ``Q3 + iqr_multiplier * IQR``."""
    session_totals = (
        usage.dropna(subset=["session_code", "used_tokens"])
        .groupBy("feature", "session_code")
        .agg(count("*").alias("requests"), F.sum("used_tokens").alias("total_tokens"))
    )
    quartiles = exact_percentiles(
        session_totals,
        ["feature"],
        "total_tokens",
        {"q1": 25, "q3": 75},
        sums={"feature_tokens": col("total_tokens")},
    )
    upper_fence = col("q3") + iqr_multiplier * (col("q3") - col("q1"))
    # Materialize so Spark knows the size and can broadcast, avoiding a low-cardinality shuffle.
    thresholds = materialize(quartiles.withColumn("fence", upper_fence))
    return (
        null_safe_join(session_totals, thresholds, ["feature"])
        .filter(col("total_tokens") > col("fence"))
        .select(
            *session_totals.columns,
            "fence",
            try_divide("total_tokens", "feature_tokens").alias("token_share"),
        )
    )


def token_request_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every LLM call with the latest user message at or before it."""
    return attribute_requests(*read_billing_inputs(spark, data_dir))


def token_outlier_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sessions with unusually high token usage for a feature."""
    return find_token_outliers(read_table(spark, data_dir, "genai_requests_usage"))
