"""Transform detail fetches into rows for the conversation and message tables."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_min,
    array_size,
    ceil,
    coalesce,
    col,
    explode_outer,
    greatest,
    lit,
    max_by,
    octet_length,
    try_parse_json,
    unix_micros,
)
from pyspark.sql.types import ArrayType, DoubleType, StructField, StructType

from turnwise.functions.messages import (
    BOT_MESSAGE_TYPE,
    USER_MESSAGE_TYPE,
    message_contents,
)
from turnwise.functions.times import parse_date
from turnwise.operators.documents import with_parsed_json
from turnwise.operators.json_types import (
    infer_types,
    null_types_to_string,
    to_storable_type,
)
from turnwise.operators.skew import salted_lookup_join
from turnwise.plans.ingest.new_fields import (
    field_columns,
    map_fields_to_columns,
    get_stored_fields,
)
from turnwise.plans.ingest.runs import DatedTable, repartition_by_run_and_date
from turnwise.sources.schemas import DETAIL_DOCUMENT, struct_schema

CONVERSATION_TABLE = "conversation"
MESSAGE_TABLE = "message"

# Conversation table columns, including intermediate ones, that are not API document fields.
DERIVED_COLUMNS = frozenset(
    {
        "fetch_id",
        "original_session_code",
        "channel_name",
        "conversation_started_at",
        "left_channel",
        "right_channel",
        "raw_api_response",
        "scored_messages",
        "min_confidence",
        "date",
        "doc",
    }
)

_BYTES_PER_VALUE = 10
_CONFIDENCE_SCHEMA = struct_schema(
    messages=ArrayType(struct_schema(confidence=DoubleType()))
)


def get_pinned_schema(table_schema: StructType) -> StructType:
    """Return the schema for parsing details: the document fields already in ``table_schema``.

    This keeps API schema drift from changing the table. New fields stay in the raw response until
    a backfill promotes them to columns, after which new runs populate those columns too.
    """
    fields = get_stored_fields(table_schema, DERIVED_COLUMNS)
    return StructType(
        [StructField(name, column.dataType) for name, column in fields.items()]
    )


def infer_detail_schema(valid_fetches: DataFrame) -> StructType:
    """Infer the schema from the first run's bodies, typing all-null fields as strings."""
    first_run_micros = valid_fetches.agg(F.min(unix_micros("run_at"))).first()[0]
    bodies = valid_fetches.filter(unix_micros("run_at") == lit(first_run_micros))
    (inferred_type,) = infer_types(bodies, try_parse_json("body"))
    fields = (
        null_types_to_string(inferred_type)
        if isinstance(inferred_type, StructType)
        else []
    )
    return StructType(
        [StructField(field.name, to_storable_type(field.dataType)) for field in fields]
    )


def parse_fetches(details: DataFrame, items: DataFrame) -> DataFrame:
    """Add the parsed ``doc``, a ``listed`` flag, the start time and the ``date`` to each fetch.

    Documents have no timestamp, so the start time comes from the session's last list item in the
    same run.

    Response bodies make up most of the shuffle volume. They are repartitioned by date as raw text,
    then parsed in the partitions that both the conversation and message tables are written from.
    """
    start_times = (
        items.dropna(subset="session_code")
        .groupBy("run_at", col("session_code").alias("original_session_code"))
        .agg(
            max_by("conversation_started_at", "item_id").alias(
                "conversation_started_at"
            )
        )
        .withColumns(
            {"listed": lit(True), "date": parse_date("conversation_started_at")}
        )
    )
    # Compute sizes before the join so that aggregating them does not shuffle the bodies.
    size = greatest(ceil(octet_length("body") / _BYTES_PER_VALUE), lit(1))
    sized_details = details.withColumn("size", size)
    join_keys = ["run_at", "original_session_code"]
    # A sort-merge join would sort the bodies and spill them once they exceed task memory.
    joined = salted_lookup_join(
        sized_details, start_times.hint("shuffle_hash"), join_keys, "fetch_id"
    )
    repartitioned = repartition_by_run_and_date(
        joined.fillna({"listed": False}), col("size"), col("fetch_id")
    )
    return with_parsed_json(repartitioned, DETAIL_DOCUMENT)


def build_detail_tables(
    fetches: DataFrame, table_schema: StructType, infer_schema: bool
) -> list[DatedTable]:
    """Build the conversation and message tables from fetches that are parseable and have a date.

    A new conversation table uses the declared schema or, with ``infer_schema``, the schema of its
    first run. In that case, table creation is deferred until a run has valid fetches.
    """
    valid_fetches = fetches.filter(col("doc").isNotNull() & col("date").isNotNull())
    infer_schema = infer_schema and not table_schema.names
    if "raw_api_response" in table_schema.names:
        doc_schema = get_pinned_schema(table_schema)
    elif infer_schema:
        doc_schema = infer_detail_schema(valid_fetches)
    else:
        # Add any declared fields that are missing from an externally created table.
        fields = {
            field.name: field
            for field in [*DETAIL_DOCUMENT, *get_pinned_schema(table_schema)]
        }
        doc_schema = StructType(list(fields.values()))
    transforms = {MESSAGE_TABLE: lambda df, _: build_message_rows(df)}
    if not (infer_schema and valid_fetches.isEmpty()):
        transforms[CONVERSATION_TABLE] = lambda df, _: build_conversation_rows(
            df, doc_schema, table_schema
        )
    return [
        DatedTable(name, valid_fetches, transform, col("size"))
        for name, transform in transforms.items()
    ]


def build_conversation_rows(
    fetches: DataFrame, doc_schema: StructType, table_schema: StructType
) -> DataFrame:
    """Build one row per fetch with its document fields, bot and user messages, and raw response.

    The confidence columns are included once a backfill has added them to ``table_schema``.
    """
    df = fetches.select(
        "fetch_id",
        "original_session_code",
        "doc",
        col("doc.channel.name").alias("channel_name"),
        "conversation_started_at",
        message_contents("doc.messages", BOT_MESSAGE_TYPE).alias("left_channel"),
        message_contents("doc.messages", USER_MESSAGE_TYPE).alias("right_channel"),
        col("body").alias("raw_api_response"),
        "date",
    )
    if doc_schema != DETAIL_DOCUMENT:
        df = with_parsed_json(df, doc_schema, "raw_api_response")
    df = _flatten_document(df, doc_schema, table_schema)
    return with_confidences(df) if "min_confidence" in table_schema.names else df


def with_backfilled_fields(conversations: DataFrame, fields: StructType) -> DataFrame:
    """Parse top-level ``fields`` from the raw responses and add them as columns."""
    parsed = with_parsed_json(conversations, fields, "raw_api_response")
    return _flatten_document(parsed, fields, conversations.schema)


def with_confidences(df: DataFrame) -> DataFrame:
    """Add the scored message count and minimum confidence, parsed from the raw responses."""
    confidences = array_compact("doc.messages.confidence")
    summary_cols = {
        "scored_messages": coalesce(array_size(confidences), lit(0)).cast("long"),
        "min_confidence": array_min(confidences),
    }
    return (
        with_parsed_json(df, _CONFIDENCE_SCHEMA, "raw_api_response")
        .withColumns(summary_cols)
        .drop("doc")
    )


def _flatten_document(
    df: DataFrame, doc_schema: StructType, table_schema: StructType
) -> DataFrame:
    """Replace ``doc`` with one column per field, overwriting columns of the same name."""
    column_mapping = map_fields_to_columns(
        doc_schema.names, table_schema, DERIVED_COLUMNS
    )
    columns = df.drop(*column_mapping.values()).columns
    doc_index = columns.index("doc")
    columns[doc_index : doc_index + 1] = field_columns(
        col("doc"), doc_schema, column_mapping
    )
    return df.select(columns)


def build_message_rows(fetches: DataFrame) -> DataFrame:
    """Explode to one row per message and NLP response; an empty array yields one row with nulls."""
    return (
        fetches.withColumn("message", explode_outer("doc.messages"))
        .withColumn("response", explode_outer("message.nlpResponses"))
        .selectExpr(
            "doc.channel.botUuid AS bot_uuid",
            "doc.channel.name AS channel_name",
            "doc.channel.description AS channel_description",
            "original_session_code",
            "doc.sessionCode AS session_code",
            "message.messageId AS message_id",
            "message.type",
            "message.content",
            "message.intent",
            "message.isNe AS is_ne",
            "response.responseType AS response_type",
            "response.responseName AS response_name",
            "conversation_started_at",
            "message",
            "response",
            "date",
        )
    )
