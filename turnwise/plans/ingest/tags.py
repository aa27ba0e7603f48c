"""Transform conversation list items into rows of the tags table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    ceil,
    col,
    explode,
    explode_outer,
    greatest,
    lit,
    sequence,
    struct,
)

from turnwise.plans.ingest.runs import DatedTable
from turnwise.sources.schemas import API_TABLES

TAGS_TABLE = "tags"

_VALUES_PER_CHUNK = 20_000
_NON_TAG_VALUES_PER_ROW = 15


def build_tags_table(dated_items: DataFrame) -> DatedTable:
    """Build the tags table definition from dated list items.

    Every output row repeats its item's tags, so an item with 100 flows and 100 tags expands to two
    million values. To avoid skew, such items are split into chunks of a few flows each, which
    separate tasks can write.
    """
    flows = col("flows_travelled_names")
    flow_count = greatest(array_size(flows), lit(1))
    tag_count = greatest(array_size("tags"), lit(1)).cast("long")
    values_per_flow = tag_count * (2 * tag_count + _NON_TAG_VALUES_PER_ROW)
    flows_per_chunk = ceil(_VALUES_PER_CHUNK / values_per_flow).cast("int")
    chunk_starts = dated_items.withColumn(
        "_start", explode(sequence(lit(1), flow_count, flows_per_chunk))
    )
    return DatedTable(
        TAGS_TABLE,
        chunk_starts.withColumn(
            "flows_travelled_names", F.slice(flows, col("_start"), flows_per_chunk)
        ),
        lambda chunks, _: build_tag_rows(chunks.drop("_start")),
        size=flow_count * values_per_flow,
        key=struct("item_id", "_start"),
    )


def build_tag_rows(dated_items: DataFrame) -> DataFrame:
    """Explode to one row per list item, travelled flow and tag; an empty array yields one null.

    Columns outside the declared schema are passed through.
    """
    declared_columns = {"date", *API_TABLES["conversation_list"].names}
    return (
        dated_items.withColumn(
            "flows_travelled_name", explode_outer("flows_travelled_names")
        )
        .withColumn("tag", explode_outer("tags"))
        .selectExpr(
            "channel.bot_uuid",
            "channel.name AS channel_name",
            "channel.uuid AS channel_uuid",
            "conversation_started_at",
            "duration_in_seconds",
            "flows_travelled",
            "satisfaction",
            "session_code",
            "user_message",
            "user_messages",
            "flows_travelled_name",
            "tag.name AS tag_name",
            "tag.uuid AS tag_uuid",
            "tags",
            "tag",
            *[
                column
                for column in dated_items.columns
                if column not in declared_columns
            ],
            "date",
        )
    )
