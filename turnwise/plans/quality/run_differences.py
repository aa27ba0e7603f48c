"""Change detection between API runs that cover the same dates."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    explode,
    greatest,
    lag,
    lead,
    least,
    row_number,
    sort_array,
    struct,
    when,
)

from turnwise.functions.tags import DEFAULT_TAGS, OutcomeTags, has_tag, tag_names
from turnwise.operators.latest import latest_per_key
from turnwise.plans.ingest.runs import get_dated_items, get_run_date_ranges
from turnwise.sources.tables import read_table


def detect_session_changes(items: DataFrame) -> DataFrame:
    """Return the sessions each run added, removed or changed on dates the previous run covers too."""
    version = struct("duration_in_seconds", "satisfaction", tag_names().alias("tags"))
    versions = _filter_valid_items(items).select(
        "run_at", "session_code", "item_id", "date", version.alias("version")
    )
    latest_versions = latest_per_key(versions, ["run_at", "session_code"], ["item_id"])
    # Safe to broadcast: at most two rows per run, regardless of the number of sessions.
    run_pairs = broadcast(_pair_consecutive_runs(get_run_date_ranges(latest_versions)))
    version_pairs = (
        latest_versions.join(run_pairs, "run_at")
        .filter(col("date").between(col("first_shared"), col("last_shared")))
        .groupBy(col("later_run").alias("run_at"), "session_code")
        .agg(
            F.max(when(~col("is_later"), col("version"))).alias("old"),
            F.max(when(col("is_later"), col("version"))).alias("new"),
        )
    )

    def diff_tags(left_col: str, right_col: str) -> Column:
        tags = [coalesce(f"{name}.tags", array()) for name in (left_col, right_col)]
        return sort_array(array_except(*tags))

    old, new = col("old"), col("new")
    change_type = (
        when(old.isNull(), "added").when(new.isNull(), "removed").otherwise("changed")
    )
    return version_pairs.filter(~old.eqNullSafe(new)).select(
        "run_at",
        "session_code",
        change_type.alias("change"),
        old["duration_in_seconds"].alias("old_seconds"),
        new["duration_in_seconds"].alias("new_seconds"),
        diff_tags("new", "old").alias("tags_added"),
        diff_tags("old", "new").alias("tags_removed"),
    )


def _pair_consecutive_runs(date_ranges: DataFrame) -> DataFrame:
    """Return a row for each run in every consecutive pair, with the pair's overlapping date range.

    ``date_ranges`` has one row per run, so it is small enough to sort in a single partition.
    """
    previous_run = lag(struct(*date_ranges.columns)).over(Window.orderBy("run_at"))
    pairs = date_ranges.withColumn("previous", previous_run).filter(
        col("previous").isNotNull()
    )
    exploded = pairs.select(
        col("run_at").alias("later_run"),
        greatest("min_date", "previous.min_date").alias("first_shared"),
        least("max_date", "previous.max_date").alias("last_shared"),
        explode(array("previous.run_at", "run_at")).alias("side"),
    )
    flagged = exploded.withColumn("is_later", col("side") == col("later_run"))
    return flagged.withColumnRenamed("side", "run_at")


def compute_restatements(
    items: DataFrame, tags: OutcomeTags = DEFAULT_TAGS
) -> DataFrame:
    """Compute counts per run and date, with deltas from the previous run that included the date."""
    counts = (
        _filter_valid_items(items)
        .groupBy("run_at", col("date").alias("record_date"), "session_code")
        .agg(
            F.max(has_tag(tags.agent)).alias("agent"),
            F.max(has_tag(tags.contained)).alias("contained"),
        )
        .groupBy("run_at", "record_date")
        .agg(
            count("*").alias("call_offered"),
            count_if("agent").alias("agent_sessions"),
            count_if("contained").alias("contained_sessions"),
        )
    )
    date_window = Window.partitionBy("record_date").orderBy("run_at")

    def compute_delta(metric: str) -> Column:
        return col(metric) - lag(metric).over(date_window)

    return counts.withColumns(
        {
            "previous_run_at": lag("run_at").over(date_window),
            "offered_change": compute_delta("call_offered"),
            "agent_change": compute_delta("agent_sessions"),
            "contained_change": compute_delta("contained_sessions"),
        }
    )


def build_session_history(items: DataFrame) -> DataFrame:
    """Build an SCD Type 2 session history, with each version valid until a later run changes it.

    A run that omits a session does not close its version, and the current version has a null
    ``valid_until``. Sessions are deduplicated to one row per run before the window is sorted.
    """
    state = struct(
        "conversation_started_at",
        "duration_in_seconds",
        "satisfaction",
        tag_names().alias("tag_names"),
    )
    session_states = items.dropna(subset="session_code").select(
        "session_code", "run_at", "item_id", state.alias("state")
    )
    session_window = Window.partitionBy("session_code").orderBy("run_at")
    return (
        latest_per_key(session_states, ["session_code", "run_at"], ["item_id"])
        .withColumn(
            "unchanged", lag("state").over(session_window).eqNullSafe(col("state"))
        )
        .filter(~col("unchanged"))
        .select(
            "session_code",
            row_number().over(session_window).alias("version"),
            col("run_at").alias("valid_from"),
            lead("run_at").over(session_window).alias("valid_until"),
            "state.*",
        )
    )


def _filter_valid_items(items: DataFrame) -> DataFrame:
    return get_dated_items(items).filter(
        col("run_at").isNotNull() & col("session_code").isNotNull()
    )


def session_changes_between_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return late-arriving, removed and changed sessions between consecutive API runs."""
    return detect_session_changes(read_table(spark, data_dir, "conversation_list"))


def call_flow_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how each day's call-flow counts changed as later runs refetched that day."""
    return compute_restatements(read_table(spark, data_dir, "conversation_list"))


def session_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each session's point-in-time history from the API, for auditing earlier reports."""
    return build_session_history(read_table(spark, data_dir, "conversation_list"))
