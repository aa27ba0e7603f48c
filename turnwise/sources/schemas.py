"""Schemas for the input tables and the reporting API's JSON responses."""

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

TEXT = StringType()
INT = IntegerType()
LONG = LongType()
FLAG, INSTANT = BooleanType(), TimestampType()


def struct_schema(**fields: DataType) -> StructType:
    """Build a struct of nullable fields in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in fields.items()]
    )


DATABASE_TABLES = {
    "user_interaction": struct_schema(
        interaction_id=LONG,
        session_code=TEXT,
        create_date=INSTANT,
        text=TEXT,
        user_sent=INT,
        channel_name=TEXT,
        caller_ref=TEXT,
    ),
    "genai_requests_usage": struct_schema(
        request_id=LONG,
        session_code=TEXT,
        create_date=INSTANT,
        feature=TEXT,
        used_tokens=INT,
    ),
    "tag_catalog": struct_schema(
        tag_id=LONG, tag_uuid=TEXT, tag_name=TEXT, removed=INT, create_date=INSTANT
    ),
    "tag_use": struct_schema(
        tag_use_id=LONG,
        tag_id=LONG,
        session_code=TEXT,
        interaction_id=LONG,
        create_date=INSTANT,
    ),
}

API_TABLES = {
    "conversation_list": struct_schema(
        item_id=LONG,
        run_at=INSTANT,
        session_code=TEXT,
        conversation_started_at=TEXT,
        duration_in_seconds=LONG,
        flows_travelled=TEXT,
        flows_travelled_names=ArrayType(TEXT),
        satisfaction=TEXT,
        user_message=TEXT,
        user_messages=TEXT,
        tags=ArrayType(struct_schema(name=TEXT, uuid=TEXT)),
        channel=struct_schema(bot_uuid=TEXT, name=TEXT, uuid=TEXT),
    ),
    "conversation_details": struct_schema(
        fetch_id=LONG, run_at=INSTANT, original_session_code=TEXT, body=TEXT
    ),
    "message_pages": struct_schema(
        listing_id=LONG, page_no=INT, run_at=INSTANT, body=TEXT
    ),
}

# The conversation list is also available as raw, unparsed API pages.
TABLES = (
    DATABASE_TABLES | API_TABLES | {"conversation_pages": API_TABLES["message_pages"]}
)

LIST_ITEM = struct_schema(
    sessionCode=TEXT,
    conversationStartedAt=TEXT,
    durationInSeconds=LONG,
    flowsTravelled=TEXT,
    flowsTravelledNames=ArrayType(TEXT),
    satisfaction=TEXT,
    userMessage=TEXT,
    userMessages=TEXT,
    tags=ArrayType(struct_schema(name=TEXT, uuid=TEXT)),
    channel=struct_schema(botUuid=TEXT, name=TEXT, uuid=TEXT),
)

MESSAGE = struct_schema(
    messageId=TEXT,
    type=TEXT,
    content=TEXT,
    intent=TEXT,
    isNe=FLAG,
    nlpResponses=ArrayType(struct_schema(responseType=TEXT, responseName=TEXT)),
)

DETAIL_DOCUMENT = struct_schema(
    sessionCode=TEXT,
    channel=struct_schema(botUuid=TEXT, name=TEXT, description=TEXT),
    messages=ArrayType(MESSAGE),
)

DELIVERED_MESSAGE = struct_schema(
    messageId=TEXT, sessionCode=TEXT, deliveredAt=TEXT, answerNames=ArrayType(TEXT)
)


def id_column(table: str) -> str:
    """Return the name of the table's ID column, which increases in arrival order."""
    return TABLES[table].names[0]


def page_schema(item_type: DataType) -> StructType:
    """Return the envelope schema for one page of a paginated API response."""
    return struct_schema(content=ArrayType(item_type), last=FLAG)


def detail_schema_with_message_fields(*fields: str) -> StructType:
    """Return the detail schema pruned to the given message fields, so parsing skips the rest."""
    return struct_schema(
        messages=ArrayType(StructType([MESSAGE[name] for name in fields]))
    )
