"""Streaming tag counts and tag-to-interaction joins."""

import math
from collections.abc import Collection, Sequence
from datetime import date, timedelta
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, struct, unix_date, unix_micros
from pyspark.sql.streaming import StreamingQuery

from turnwise.functions.times import SECOND_MICROS, utc_date
from turnwise.operators.writers import repartition_by_date
from turnwise.session import cached
from turnwise.sources.tables import read_table
from turnwise.storage.merge_table import MergeTable
from turnwise.storage.warehouse import Warehouse
from turnwise.streaming.replay import replay
from turnwise.streaming.runner import StreamTarget

TAG_CONTEXT_TABLE = "live_tag_context"
SEEN_USES_TABLE = "live_tag_context_use"
SEEN_MESSAGES_TABLE = "live_tag_context_message"
WANTED_IDS_TABLE = "live_tag_context_wanted"


def get_live_tag_counts_table(warehouse: Warehouse) -> MergeTable:
    """Return the table of usage counts per sliding window and tag name."""
    keys = ["window_start", "window_end", "tag_name"]
    return MergeTable(warehouse, "live_tag_count", keys, _sum_tag_counts)


def _sum_tag_counts(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    return rows.groupBy(*keys).agg(F.sum("uses").alias("uses"))


def start_tag_counts(
    uses: DataFrame,
    target: StreamTarget,
    catalog: DataFrame,
    window: str = "1 hour",
    slide: str = "15 minutes",
) -> StreamingQuery:
    """Count the uses of each named tag in sliding event-time windows."""
    windowed_df = (
        uses.join(catalog.select("tag_id", "tag_name").dropna(), "tag_id")
        .select(F.window("create_date", window, slide), "tag_name")
        .selectExpr(
            "window.start window_start", "window.end window_end", "tag_name", "1 uses"
        )
    )
    return target.for_each_batch(
        windowed_df, get_live_tag_counts_table(target.warehouse).merge
    )


def start_tag_context(
    uses: DataFrame,
    interactions: DataFrame,
    target: StreamTarget,
    catalog: DataFrame,
    within_seconds: int = 60,
) -> StreamingQuery:
    """Join each tag use to the interaction that set it, regardless of arrival order.

    Both sides are stored in date-partitioned tables. A match is emitted by the batch containing
    the later arrival, which reads only the other side's partitions that could match within
    ``within_seconds``. Messages from earlier batches are filtered to those referenced by a new tag
    use before their text is joined.
    """
    streams = {
        SEEN_USES_TABLE: uses.select(
            "interaction_id", "create_date", "tag_use_id", "tag_id"
        ),
        SEEN_MESSAGES_TABLE: interactions.select(
            "interaction_id", "create_date", "session_code", "channel_name", "text"
        ),
    }
    uses_df, messages_df = (
        df.withColumn("side", lit(table)) for table, df in streams.items()
    )
    union_df = uses_df.unionByName(messages_df, allowMissingColumns=True).dropna(
        subset="create_date"
    )

    def write_side(
        batch_df: DataFrame, table: str, batch_id: int
    ) -> tuple[DataFrame, Column]:
        """Write one join side's new rows and return them with a date filter for the other side."""
        df = batch_df.filter(col("side") == table).select(
            *streams[table].columns, "date"
        )
        cells_by_date = dict(
            df.groupBy("date").agg(count("*") * len(df.columns)).collect()
        )
        repartitioned_df = repartition_by_date(
            df, "date", cells_by_date, struct(*df.columns[:3])
        )
        target.store_batch(table, repartitioned_df, batch_id, "date")
        stored_df = target.warehouse.read(table).filter(col("batch") == batch_id)
        return stored_df, _build_date_filter(cells_by_date, within_seconds)

    def filter_referenced(new_uses: DataFrame, messages: DataFrame) -> DataFrame:
        """Return the messages referenced by ``new_uses``.

        The matching IDs are materialized so that Spark has an accurate, small size estimate.
        """
        ids_df = messages.select("interaction_id").join(
            new_uses, "interaction_id", "left_semi"
        )
        target.warehouse.replace_partitions(WANTED_IDS_TABLE, ids_df, [])
        return messages.join(
            target.warehouse.read(WANTED_IDS_TABLE), "interaction_id", "left_semi"
        )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df):
            new_uses, message_date_filter = write_side(
                batch_df, SEEN_USES_TABLE, batch_id
            )
            new_messages, use_date_filter = write_side(
                batch_df, SEEN_MESSAGES_TABLE, batch_id
            )
        all_uses = target.batches_before(SEEN_USES_TABLE, batch_id + 1).filter(
            use_date_filter
        )
        prior_messages = target.batches_before(SEEN_MESSAGES_TABLE, batch_id).filter(
            message_date_filter
        )
        join_fn = partial(_pairs, catalog=catalog, within_seconds=within_seconds)
        joined_df = join_fn(all_uses, new_messages).union(
            join_fn(new_uses, filter_referenced(new_uses, prior_messages))
        )
        target.store_batch(TAG_CONTEXT_TABLE, joined_df, batch_id)

    return target.for_each_batch(
        union_df.withColumn("date", utc_date("create_date")), process_batch
    )


def _build_date_filter(dates: Collection[date], seconds: int) -> Column:
    margin_days = math.ceil(timedelta(seconds=seconds) / timedelta(days=1))
    epoch_days = {
        (day - date(1970, 1, 1)).days + n
        for day in dates
        for n in range(-margin_days, margin_days + 1)
    }
    return unix_date("date").isin(sorted(epoch_days))


def _pairs(
    uses: DataFrame, messages: DataFrame, catalog: DataFrame, within_seconds: int
) -> DataFrame:
    uses_df = uses.selectExpr(
        "tag_use_id", "tag_id", "interaction_id", "create_date AS tagged_at"
    )
    offset_micros = unix_micros("tagged_at") - unix_micros("create_date")
    return (
        uses_df.join(messages, "interaction_id")
        .filter(F.abs(offset_micros) <= within_seconds * SECOND_MICROS)
        .join(catalog.select("tag_id", "tag_name"), "tag_id", "left")
        .select(
            "tag_use_id",
            "interaction_id",
            "session_code",
            "channel_name",
            "text",
            "tag_name",
            (offset_micros / SECOND_MICROS).alias("offset_seconds"),
        )
    )


def stream_tag_sliding_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the tag log and return tag counts for one-hour windows sliding every 15 minutes."""
    start_query = partial(
        start_tag_counts, catalog=read_table(spark, data_dir, "tag_catalog")
    )
    return get_live_tag_counts_table(
        replay(spark, data_dir, ["tag_use"], start_query)
    ).read()


def stream_tag_interaction_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the tag and interaction logs and return each tag use with the message that set it."""
    start_query = partial(
        start_tag_context, catalog=read_table(spark, data_dir, "tag_catalog")
    )
    warehouse = replay(spark, data_dir, ["tag_use", "user_interaction"], start_query)
    return warehouse.read(TAG_CONTEXT_TABLE).drop("batch")
