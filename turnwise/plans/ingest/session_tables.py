"""Tables with one row per session, maintained by incremental merges."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, max_by, struct

from turnwise.functions.numbers import total
from turnwise.functions.tags import tag_names
from turnwise.operators.id_ranges import id_ranges
from turnwise.plans.ingest.runs import list_landed_runs, filter_by_runs
from turnwise.plans.interactions import is_from_user
from turnwise.sources.tables import read_table
from turnwise.storage.merge_table import MergeTable
from turnwise.storage.warehouse import Warehouse

REPLAYED_LOADS = 3


def session_summaries_table(warehouse: Warehouse) -> MergeTable:
    """Return the table of per-session start times, end times and interaction counts."""
    return MergeTable(
        warehouse, "session_summary", ["session_code"], _combine_summaries
    )


def merge_interactions(interactions: DataFrame, warehouse: Warehouse) -> None:
    """Merge interactions with ids above the high watermark into the session summaries."""
    table = session_summaries_table(warehouse)
    interaction_id = col("interaction_id")
    watermark = table.position()
    new_interactions = (
        interactions
        if watermark is None
        else interactions.filter(interaction_id > watermark)
    )
    # Capture the upper bound first, so rows arriving mid-merge are deferred to the next merge.
    max_id = new_interactions.agg(F.max(interaction_id)).first()[0]
    updates = new_interactions.filter(
        col("session_code").isNotNull() & (interaction_id <= lit(max_id))
    ).select(
        "session_code",
        col("create_date").alias("start_date"),
        col("create_date").alias("end_date"),
        lit(1).alias("interactions"),
        is_from_user().cast("int").alias("user_requests"),
        interaction_id.alias("last_interaction_id"),
    )
    table.merge(updates, watermark if max_id is None else max_id)


def _combine_summaries(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    return rows.groupBy(*keys).agg(
        F.min("start_date").alias("start_date"),
        F.max("end_date").alias("end_date"),
        total("interactions").alias("interactions"),
        total("user_requests").alias("user_requests"),
        F.max("last_interaction_id").alias("last_interaction_id"),
    )


def listed_sessions_table(warehouse: Warehouse) -> MergeTable:
    """Return the table of each session's latest list item and its first- and last-seen runs."""
    return MergeTable(warehouse, "listed_session", ["session_code"], _combine_listings)


def merge_list_items(items: DataFrame, warehouse: Warehouse) -> None:
    """Upsert list items. The merge is idempotent and accepts runs in any order."""
    updates = items.dropna(subset="session_code").select(
        "session_code",
        "item_id",
        "conversation_started_at",
        "duration_in_seconds",
        "satisfaction",
        tag_names().alias("tag_names"),
        col("run_at").alias("first_run_at"),
        col("run_at").alias("last_run_at"),
    )
    listed_sessions_table(warehouse).merge(updates)


def _combine_listings(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    item_columns = [
        name
        for name in rows.columns
        if name not in (*keys, "first_run_at", "last_run_at")
    ]
    merged = rows.groupBy(*keys).agg(
        max_by(struct(*item_columns), struct("last_run_at", "item_id")).alias("newest"),
        F.min("first_run_at").alias("first_run_at"),
        F.max("last_run_at").alias("last_run_at"),
    )
    return merged.select(*keys, "newest.*", "first_run_at", "last_run_at")


def session_state_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the session summaries by merging the interaction log in incremental batches."""
    warehouse = Warehouse.scratch(spark)
    interactions = read_table(spark, data_dir, "user_interaction")
    for predicate in id_ranges(interactions, "interaction_id", REPLAYED_LOADS):
        merge_interactions(interactions.filter(predicate), warehouse)
    return session_summaries_table(warehouse).read()


def session_upsert_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert API runs one at a time and return the latest row for each listed session."""
    warehouse = Warehouse.scratch(spark)
    items = read_table(spark, data_dir, "conversation_list")
    for batch_df in [
        filter_by_runs(items, [run]) for run in list_landed_runs([items])
    ] or [items]:
        merge_list_items(batch_df, warehouse)
    return listed_sessions_table(warehouse).read()
