"""Backfill new conversation table columns from the stored raw responses."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from turnwise.plans.ingest.api import load_into_scratch
from turnwise.plans.ingest.conversations import (
    CONVERSATION_TABLE,
    with_confidences,
    with_backfilled_fields,
)
from turnwise.sources.schemas import TEXT, struct_schema
from turnwise.storage.warehouse import Warehouse

ADDED_FIELDS = struct_schema(language=TEXT)


def backfill_conversations(
    warehouse: Warehouse, fields: StructType = ADDED_FIELDS, since: date | None = None
) -> None:
    """Add top-level document ``fields`` and a summary of message confidences as columns.

    No data is re-fetched. Each date partition (from ``since`` onward, if given) is rewritten from
    its own raw responses without a shuffle, and is swapped in only after all have been written.
    """
    conversations = warehouse.read(CONVERSATION_TABLE)
    if since:
        conversations = conversations.filter(col("date") >= since)
    backfilled = with_confidences(with_backfilled_fields(conversations, fields))
    warehouse.replace_partitions(CONVERSATION_TABLE, backfilled, ["date"])


def raw_field_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return conversations with language and confidence columns backfilled from raw responses."""
    warehouse = load_into_scratch(spark, data_dir, CONVERSATION_TABLE)
    backfill_conversations(warehouse)
    return warehouse.read(CONVERSATION_TABLE).select(
        "fetch_id",
        "original_session_code",
        "date",
        "language",
        "scored_messages",
        "min_confidence",
    )
