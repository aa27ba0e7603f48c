"""Streaming ingestion into the cleaned and parsed tables."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when
from pyspark.sql.streaming import StreamingQuery

from turnwise.functions.messages import (
    BOT_MESSAGE_TYPE,
    USER_MESSAGE_TYPE,
    message_contents,
)
from turnwise.functions.times import parse_date, utc_date
from turnwise.operators.documents import with_parsed_json
from turnwise.operators.latest import latest_per_key
from turnwise.operators.skew import null_safe_join
from turnwise.plans.current import FETCH_ORDER
from turnwise.plans.ingest.answers import (
    build_answer_rows,
    explode_page_items,
    parse_pages,
)
from turnwise.plans.ingest.snapshots import with_clean_text
from turnwise.session import cached
from turnwise.sources.schemas import TEXT, detail_schema_with_message_fields
from turnwise.storage.merge_table import MergeTable
from turnwise.storage.warehouse import Warehouse
from turnwise.streaming.replay import replay
from turnwise.streaming.runner import StreamTarget

INTERACTIONS_TABLE = "live_interaction"
REJECTED_FETCHES_TABLE = "live_rejected_fetch"
ANSWER_FEED_TABLE = "live_answer"

_ANSWER_KEYS = ("message_id", "session_code", "delivered_at", "answer_name")


def start_interaction_cleaning(
    interactions: DataFrame, target: StreamTarget
) -> StreamingQuery:
    """Append all interactions, including late arrivals, with their cleaned text and UTC date."""
    cleaned_df = with_clean_text(interactions).withColumn(
        "record_date", utc_date("create_date")
    )
    return target.append_to(INTERACTIONS_TABLE, cleaned_df)


def live_conversations_table(warehouse: Warehouse) -> MergeTable:
    """Return the table holding the latest valid document for each session."""
    merge_fn = partial(latest_per_key, order=FETCH_ORDER)
    return MergeTable(
        warehouse, "live_conversation", ["original_session_code"], merge_fn
    )


def start_detail_ingest(details: DataFrame, target: StreamTarget) -> StreamingQuery:
    """Upsert documents; quarantine fetches with invalid JSON, no session code or null messages."""
    rejection_reason = (
        when(col("original_session_code").isNull(), "no_session")
        .when(col("doc").isNull(), "unreadable")
        .when(col("doc.messages").isNull(), "no_messages")
    )
    schema = detail_schema_with_message_fields("type", "content").add(
        "sessionCode", TEXT
    )
    fetch_cols = ["original_session_code", "fetch_id", "run_at"]
    parsed_df = with_parsed_json(details, schema).select(
        *fetch_cols,
        col("doc.sessionCode").alias("session_code"),
        message_contents("doc.messages", BOT_MESSAGE_TYPE).alias("left_channel"),
        message_contents("doc.messages", USER_MESSAGE_TYPE).alias("right_channel"),
        rejection_reason.alias("reason"),
        when(rejection_reason.isNotNull(), col("body")).alias("raw_text"),
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        is_rejected = col("reason").isNotNull()
        with cached(batch_df):
            rejected_df = batch_df.filter(is_rejected).select(
                *fetch_cols, "reason", "raw_text"
            )
            target.store_batch(REJECTED_FETCHES_TABLE, rejected_df, batch_id)
            valid_df = batch_df.filter(~is_rejected).drop("reason", "raw_text")
            live_conversations_table(target.warehouse).merge(valid_df, batch_id)

    return target.for_each_batch(parsed_df, process_batch)


def start_answer_feed(pages: DataFrame, target: StreamTarget) -> StreamingQuery:
    """Append delivered answers, deduplicating across batches with no limit on lateness.

    Each batch is anti-joined against rows from earlier batches with the same dates. The feed's
    files are sorted by date, so file statistics allow data skipping for other dates.
    """
    answers_df = build_answer_rows(explode_page_items(parse_pages(pages))).filter(
        col("message_id").isNotNull()
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(
            batch_df.distinct().withColumn("date", parse_date("delivered_at"))
        ) as new_df:
            if target.warehouse.exists(ANSWER_FEED_TABLE):
                dates = [
                    day
                    for (day,) in new_df.select("date").dropna().distinct().collect()
                ]
                date_filter = col("date").isin(dates) | col("date").isNull()
                existing_df = target.batches_before(ANSWER_FEED_TABLE, batch_id).filter(
                    date_filter
                )
                new_df = null_safe_join(new_df, existing_df, _ANSWER_KEYS, "left_anti")
            target.store_batch(
                ANSWER_FEED_TABLE, new_df.sortWithinPartitions("date"), batch_id
            )

    return target.for_each_batch(answers_df.select(*_ANSWER_KEYS), process_batch)


def stream_interaction_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the interaction log and return the cleaned interactions."""
    warehouse = replay(
        spark, data_dir, ["user_interaction"], start_interaction_cleaning
    )
    return warehouse.read(INTERACTIONS_TABLE).select(
        "interaction_id",
        "session_code",
        "create_date",
        "user_sent",
        "text_original",
        "text",
        "record_date",
    )


def stream_detail_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the detail fetches and return the latest valid document for each session."""
    warehouse = replay(spark, data_dir, ["conversation_details"], start_detail_ingest)
    return live_conversations_table(warehouse).read()


def stream_message_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the overlapping message pages and return the deduplicated answer feed."""
    warehouse = replay(spark, data_dir, ["message_pages"], start_answer_feed)
    return warehouse.read(ANSWER_FEED_TABLE).select(*_ANSWER_KEYS)
