"""Agent handover metrics: hourly load, escalation funnel and repeat contact rates."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    timestamp_micros,
    weekday,
    when,
)

from turnwise.functions.tags import (
    DEFAULT_TAGS,
    OUTCOMES,
    OutcomeTags,
    has_tag,
    outcome,
)
from turnwise.functions.times import (
    HOUR_MICROS,
    LOCAL_ZONE,
    SECOND_MICROS,
    local_date,
    local_hour,
    parse_timestamp,
    utc_date,
    week_start,
)
from turnwise.operators.ordered import with_preceding_max, with_next_row
from turnwise.plans.current import get_latest_sessions
from turnwise.plans.interactions import (
    first_in_session,
    filter_timestamped_session_rows,
)
from turnwise.sources.tables import read_table
from turnwise.storage.scratch import materialize

_REQUESTED, _CONNECTED, _RESOLVED = range(3)


def compute_weekly_load(
    items: DataFrame, time_zone: str = LOCAL_ZONE, tags: OutcomeTags = DEFAULT_TAGS
) -> DataFrame:
    """Count sessions and handovers by start weekday (1 is Monday) and hour in ``time_zone``."""
    sessions = get_latest_sessions(
        items,
        parse_timestamp("conversation_started_at").alias("start"),
        has_tag(tags.agent).alias("agent"),
    )
    start_date = local_date("start", time_zone)
    start_hour = local_hour("start", time_zone)
    return (
        sessions.dropna(subset="start")
        .groupBy(start_date.alias("day"), start_hour.alias("local_hour"))
        .agg(count("*").alias("started"), count_if("agent").alias("handed_over"))
        .groupBy((weekday("day") + 1).alias("weekday"), "local_hour")
        .agg(
            F.sum("started").alias("sessions"),
            F.sum("handed_over").alias("agent_sessions"),
            F.max("started").alias("busiest_day_sessions"),
        )
    )


def build_handover_funnel(
    tag_uses: DataFrame, catalog: DataFrame, tags: OutcomeTags = DEFAULT_TAGS
) -> DataFrame:
    """Count sessions per request date at each successive stage: requested, connected, resolved."""
    tag_name = col("tag_name")
    stage = col("stage")
    event_micros = col("micros")
    tag_stages = catalog.select(
        "tag_id",
        when(tag_name == tags.requested, _REQUESTED)
        .when(tag_name == tags.agent, _CONNECTED)
        .when(tag_name == tags.contained, _RESOLVED)
        .alias("stage"),
    )
    events = with_preceding_max(
        filter_timestamped_session_rows(tag_uses).join(tag_stages.dropna(), "tag_id"),
        ["session_code"],
        ["micros", "stage", "tag_use_id"],
        stage == _REQUESTED,
        "asked_before",
    )
    sessions = events.groupBy("session_code").agg(
        F.min(when(stage == _REQUESTED, event_micros)).alias("request"),
        F.min(when((stage == _CONNECTED) & col("asked_before"), event_micros)).alias(
            "connection"
        ),
        F.max(when(stage == _RESOLVED, event_micros)).alias("resolution"),
    )
    wait_micros = col("connection") - col("request")
    return (
        sessions.dropna(subset="request")
        .groupBy(utc_date(timestamp_micros("request")).alias("record_date"))
        .agg(
            count("*").alias("requested"),
            count("connection").alias("connected"),
            count_if(col("resolution") >= col("connection")).alias("resolved"),
            (avg(wait_micros) / SECOND_MICROS).alias("mean_wait_seconds"),
        )
    )


def compute_repeat_contact_rates(
    interactions: DataFrame,
    items: DataFrame,
    window_hours: int = 168,
    tags: OutcomeTags = DEFAULT_TAGS,
) -> DataFrame:
    """Compute the repeat contact rate per week and outcome.

    A session counts as repeated if its caller starts another within ``window_hours`` of its start.
    """
    sessions = (
        filter_timestamped_session_rows(
            interactions.filter(col("caller_ref").isNotNull())
        )
        .groupBy("session_code")
        .agg(first_in_session("caller_ref"), F.min("micros").alias("start"))
        .join(
            get_latest_sessions(items, outcome(tags).alias("outcome")),
            "session_code",
            "left",
        )
        .fillna({"outcome": "unlisted"})
    )
    # Aggregate to one row per caller and start time, so the next row is strictly later.
    outcome_labels = [*OUTCOMES, "unlisted"]
    session_starts = sessions.groupBy("caller_ref", "start").agg(
        *[count_if(col("outcome") == label).alias(label) for label in outcome_labels]
    )
    starts_with_next = with_next_row(
        materialize(session_starts), ["caller_ref"], ["start"], [], "next"
    )
    has_repeat_contact = col("next.start") - col("start") <= window_hours * HOUR_MICROS
    week = week_start(utc_date(timestamp_micros("start")))
    repeat_count = F.sum(when(col("came_back"), col("started")).otherwise(0))
    return (
        starts_with_next.withColumns(
            {"week_start": week, "came_back": has_repeat_contact}
        )
        .unpivot(["week_start", "came_back"], outcome_labels, "outcome", "started")
        .filter(col("started") > 0)
        .groupBy("week_start", "outcome")
        .agg(
            F.sum("started").alias("sessions"),
            repeat_count.alias("repeated_sessions"),
            (repeat_count / F.sum("started")).alias("repeat_rate"),
        )
    )


def call_load_by_local_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return conversation and handover counts by local weekday and hour, for staff planning."""
    return compute_weekly_load(read_table(spark, data_dir, "conversation_list"))


def escalation_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily counts of requested, connected and resolved handovers, with mean wait time."""
    tag_uses = read_table(spark, data_dir, "tag_use")
    return build_handover_funnel(tag_uses, read_table(spark, data_dir, "tag_catalog"))


def repeat_contact_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the share of conversations followed by a repeat contact within seven days."""
    interactions = read_table(spark, data_dir, "user_interaction")
    return compute_repeat_contact_rates(
        interactions, read_table(spark, data_dir, "conversation_list")
    )
