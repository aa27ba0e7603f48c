"""Late-arriving API changes by session age, for sizing the lookback window."""

from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count_if,
    explode,
    lag,
    lead,
    lit,
    map_from_entries,
    posexplode,
    row_number,
    struct,
    timestamp_micros,
    try_divide,
    unix_date,
    unix_micros,
)

from turnwise.functions.columns import nested_literal
from turnwise.functions.numbers import total
from turnwise.functions.tags import tag_names
from turnwise.functions.times import LOCAL_ZONE, local_date, parse_date
from turnwise.operators.documents import with_parsed_json
from turnwise.operators.latest import latest_per_key
from turnwise.plans.ingest.runs import LOOKBACK_DAYS
from turnwise.sources.schemas import LIST_ITEM, page_schema
from turnwise.sources.tables import read_table
from turnwise.storage.scratch import materialize

_SESSION_KEYS = ("sessionCode", "day")
_CHANGE_TYPES = ("added", "removed", "changed")


def compute_change_rates_by_age(
    pages: DataFrame, lookback_days: int = LOOKBACK_DAYS, zone: str = LOCAL_ZONE
) -> DataFrame:
    """Compute how often runs ``added``, ``removed`` or ``changed`` a session, by session age.

    A run checks every known session whose date is covered by both it and the previous run. A
    session counts as added in the first run that lists it, and as removed in the run after the
    last. ``missed_share`` is the share of all change events that a lookback of that age would miss.
    """
    versions = materialize(_get_latest_versions_per_run(pages))
    local_run_date = unix_date(local_date(timestamp_micros("run"), zone))
    runs = sorted(
        versions.select("run").distinct().withColumn("today", local_run_date).collect()
    )
    run_pairs = [
        {
            "before": previous_run,
            "run": run,
            "today": run_date,
            "first": run_date - lookback_days,
            "last": previous_date - 1,
        }
        for (previous_run, previous_date), (run, run_date) in pairwise(runs)
    ]
    run_pairs = nested_literal(
        run_pairs,
        "array<struct<before long, run long, today int, first int, last int>>",
    )

    session_window = Window.partitionBy(*_SESSION_KEYS).orderBy("run")
    lag_lead_cols = {
        "older": lag("version").over(session_window),
        "newer": lead("run").over(session_window),
    }
    per_run = (
        versions.withColumns(lag_lead_cols)
        .groupBy("day", "run")
        .agg(
            count_if(col("older").isNull()).alias("first"),
            count_if(col("newer").isNull()).alias("last"),
            count_if(col("older") != col("version")).alias("changed"),
        )
    )
    per_day = per_run.groupBy("day").agg(
        F.sum("first").alias("sessions"),
        map_from_entries(collect_list(struct("run", struct("*")))).alias("listed"),
    )
    covering_pairs = F.filter(
        run_pairs, lambda pair: col("day").between(pair["first"], pair["last"])
    )
    current_counts, previous_counts = (
        col("listed")[col(f"step.{run}")] for run in ("run", "before")
    )
    per_age = (
        per_day.withColumn("step", explode(covering_pairs))
        .groupBy((col("step.today") - col("day")).alias("age_days"))
        .agg(
            F.sum("sessions").alias("checks"),
            total(current_counts["first"]).alias("added"),
            total(previous_counts["last"]).alias("removed"),
            total(current_counts["changed"]).alias("changed"),
        )
    )
    # There are at most ``lookback_days`` rows, so unpartitioned windows are safe.
    event_count = sum(map(col, _CHANGE_TYPES))
    age_window = Window.orderBy("age_days")
    later_event_count = F.sum(event_count).over(
        age_window.rowsBetween(1, Window.unboundedFollowing)
    )
    missed_share = coalesce(
        try_divide(later_event_count, F.sum(event_count).over(Window.partitionBy())),
        lit(0.0),
    )
    return per_age.withColumns(
        {"event_rate": event_count / col("checks"), "missed_share": missed_share}
    )


def _get_latest_versions_per_run(pages: DataFrame) -> DataFrame:
    """Return each session's latest version per ``run``. Duplicate pages are ordered by ``body``."""
    page_keys = ["run_at", "listing_id", "page_no"]
    copy_number = row_number().over(Window.partitionBy(*page_keys).orderBy("body"))
    parsed_pages = with_parsed_json(
        pages.distinct().withColumn("copy", copy_number), page_schema(LIST_ITEM)
    )
    items = parsed_pages.select(*page_keys, "copy", posexplode("doc.content")).select(
        "*", "col.*"
    )
    order_cols = ["listing_id", "page_no", "copy", "pos"]
    versions = items.select(
        unix_micros("run_at").alias("run"),
        "sessionCode",
        unix_date(parse_date("conversationStartedAt")).alias("day"),
        struct("durationInSeconds", "satisfaction", tag_names().alias("tags")).alias(
            "version"
        ),
        *order_cols,
    )
    return latest_per_key(
        versions.dropna(subset=_SESSION_KEYS), ["run", *_SESSION_KEYS], order_cols
    ).drop(*order_cols)


def lookback_settling_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how often later runs add, remove or change a session, by session age."""
    return compute_change_rates_by_age(
        read_table(spark, data_dir, "conversation_pages")
    )
