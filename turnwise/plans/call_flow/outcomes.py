"""Conversation outcomes per session, by flow, by channel and over time."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    array_intersect,
    avg,
    col,
    count,
    count_if,
    explode_outer,
    least,
    lit,
    regexp_extract,
    sha2,
    size,
    try_divide,
    unix_date,
    when,
)

from turnwise.functions.numbers import minutes
from turnwise.functions.tags import (
    DEFAULT_TAGS,
    OutcomeTags,
    has_tag,
    outcome,
    tag_names,
)
from turnwise.functions.times import parse_date
from turnwise.operators.latest import top_per_group
from turnwise.operators.percentiles import exact_percentiles
from turnwise.operators.skew import null_safe_join
from turnwise.plans.current import get_latest_sessions
from turnwise.sources.tables import read_table


def _channel_name() -> Column:
    return col("channel.name").alias("channel_name")


def build_outcome_facts(
    items: DataFrame, tags: OutcomeTags = DEFAULT_TAGS
) -> DataFrame:
    """Build one row per session with its outcome, handover reasons and handle time."""
    by_design_tags = array_intersect(tag_names(), lit(list(tags.by_design)))
    return get_latest_sessions(
        items,
        parse_date("conversation_started_at").alias("record_date"),
        _channel_name(),
        outcome(tags).alias("outcome"),
        has_tag(tags.requested).alias("caller_requested"),
        size(by_design_tags).alias("by_design"),
        minutes("duration_in_seconds").cast("double").alias("duration_minutes"),
    )


def outcomes_by_flow(items: DataFrame, tags: OutcomeTags = DEFAULT_TAGS) -> DataFrame:
    """Aggregate outcomes per dialogue flow entered; sessions with no flow are grouped as null."""
    sessions = get_latest_sessions(
        items,
        array_distinct(array_compact("flows_travelled_names")).alias("flows"),
        has_tag(tags.agent).alias("agent"),
        has_tag(tags.contained).alias("contained"),
        "duration_in_seconds",
    )
    return (
        sessions.withColumn("flow_name", explode_outer("flows"))
        .groupBy("flow_name")
        .agg(
            count("*").alias("sessions"),
            count_if("agent").alias("agent_sessions"),
            count_if("contained").alias("contained_sessions"),
            count_if(~col("agent") & ~col("contained")).alias("abandoned_sessions"),
            (count_if("contained") / count("*")).alias("containment_rate"),
            avg("duration_in_seconds").alias("mean_seconds"),
        )
    )


def compute_containment_trend(
    items: DataFrame, tags: OutcomeTags = DEFAULT_TAGS
) -> DataFrame:
    """Compute current and previous rolling seven-day containment rates per channel and date."""
    sessions = get_latest_sessions(
        items,
        _channel_name(),
        parse_date("conversation_started_at").alias("record_date"),
        has_tag(tags.contained).alias("is_contained"),
    )
    daily_counts = (
        sessions.dropna(subset="record_date")
        .groupBy("channel_name", "record_date")
        .agg(count("*").alias("sessions"), count_if("is_contained").alias("contained"))
    )
    window = Window.partitionBy("channel_name").orderBy("day_number")
    current_7d = window.rangeBetween(-6, 0)
    previous_7d = window.rangeBetween(-13, -7)
    contained = F.sum("contained")
    offered = F.sum("sessions")
    return daily_counts.withColumn("day_number", unix_date("record_date")).select(
        *daily_counts.columns,
        offered.over(current_7d).alias("sessions_7d"),
        (contained.over(current_7d) / offered.over(current_7d)).alias("rate_7d"),
        (contained.over(previous_7d) / offered.over(previous_7d)).alias(
            "previous_rate_7d"
        ),
    )


def compute_handle_time_stats(
    items: DataFrame, tags: OutcomeTags = DEFAULT_TAGS
) -> DataFrame:
    """Compute exact handle-time percentiles and the mean valid rating per channel and outcome."""
    seconds = col("duration_in_seconds")
    sessions = get_latest_sessions(
        items,
        _channel_name(),
        outcome(tags).alias("outcome"),
        when(seconds >= 0, seconds).alias("seconds"),
        regexp_extract("satisfaction", r"^ *([1-5]) *\z", 1)
        .try_cast("int")
        .alias("rating"),
    )
    stats = exact_percentiles(
        sessions,
        ["channel_name", "outcome"],
        "seconds",
        {"p50_seconds": 50, "p90_seconds": 90},
        sums={
            "sessions": lit(1),
            "ratings": col("rating").isNotNull().cast("int"),
            "rating_points": col("rating"),
        },
    )
    return stats.select(
        "channel_name",
        "outcome",
        "sessions",
        "p50_seconds",
        "p90_seconds",
        "ratings",
        try_divide("rating_points", "ratings").alias("mean_rating"),
    )


def sample_sessions_for_review(
    items: DataFrame, sample_size: int = 25, tags: OutcomeTags = DEFAULT_TAGS
) -> DataFrame:
    """Draw a stratified sample of up to ``sample_size`` sessions per channel and outcome.

    Rows are weighted to represent their whole stratum. Selecting the lowest SHA-256 hashes of the
    session code makes the sample reproducible.
    """
    stratum_keys = ["channel_name", "outcome"]
    sessions = get_latest_sessions(
        items, _channel_name(), outcome(tags).alias("outcome")
    )
    sample = top_per_group(
        sessions, stratum_keys, [sha2("session_code", 256)], sample_size, "draw"
    )
    stratum_sizes = sessions.groupBy(*stratum_keys).agg(
        count("*").alias("stratum_sessions")
    )
    weight = col("stratum_sessions") / least("stratum_sessions", lit(sample_size))
    return null_safe_join(sample, stratum_sizes, stratum_keys).select(
        "session_code", *stratum_keys, "stratum_sessions", weight.alias("weight")
    )


def session_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one fact row per conversation, for drilling down into the call-flow metrics."""
    return build_outcome_facts(read_table(spark, data_dir, "conversation_list"))


def containment_by_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return outcome counts, containment rate and mean duration per dialogue flow."""
    return outcomes_by_flow(read_table(spark, data_dir, "conversation_list"))


def containment_rolling_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each channel's rolling seven-day containment rate and the previous week's rate."""
    return compute_containment_trend(read_table(spark, data_dir, "conversation_list"))


def handle_time_and_satisfaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return handle-time percentiles and mean rating per channel and outcome."""
    return compute_handle_time_stats(read_table(spark, data_dir, "conversation_list"))


def review_sample_by_outcome(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a reproducible sample of conversations per channel and outcome for human review."""
    return sample_sessions_for_review(read_table(spark, data_dir, "conversation_list"))
