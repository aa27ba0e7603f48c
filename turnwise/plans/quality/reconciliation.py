"""Cross-source reconciliation of sessions, tags and messages."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_union,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    explode,
    inline,
    lit,
    when,
)

from turnwise.functions.messages import BOT_MESSAGE_TYPE, has_type
from turnwise.functions.tags import tag_names
from turnwise.operators.documents import with_parsed_json
from turnwise.plans.current import get_latest_dialogues, get_latest_sessions
from turnwise.plans.interactions import session_seconds
from turnwise.sources.schemas import (
    TEXT,
    detail_schema_with_message_fields,
    page_schema,
    struct_schema,
)
from turnwise.sources.tables import read_table


def reconcile_sessions(
    items: DataFrame, interactions: DataFrame, tolerance_seconds: int = 30
) -> DataFrame:
    """Report whether each session exists in both sources and its durations are within tolerance."""
    api_sessions = get_latest_sessions(
        items,
        col("duration_in_seconds").alias("api_seconds"),
        lit(True).alias("listed"),
    )
    database_sessions = (
        interactions.filter(col("session_code").isNotNull())
        .groupBy("session_code")
        .agg(
            session_seconds().alias("database_seconds"),
            count("*").alias("interactions"),
        )
    )
    api_seconds = col("api_seconds")
    database_seconds = col("database_seconds")
    status = (
        when(col("interactions") == 0, "api_only")
        .when(col("listed").isNull(), "database_only")
        .when(api_seconds.isNull() | database_seconds.isNull(), "no_duration")
        .when(
            api_seconds.between(
                database_seconds - tolerance_seconds,
                database_seconds + tolerance_seconds,
            ),
            "agree",
        )
        .otherwise("differ")
    )
    joined = api_sessions.join(database_sessions, "session_code", "full").fillna(
        {"interactions": 0}
    )
    return joined.withColumn("status", status).drop("listed")


def reconcile_tags(
    items: DataFrame, tag_uses: DataFrame, catalog: DataFrame
) -> DataFrame:
    """Count, per tag name, the API-listed sessions that have the tag in both sources or only one."""
    api_sessions = get_latest_sessions(items, tag_names().alias("api_tags"))
    # The collected set is bounded by the catalog size, however many tag uses a session has.
    database_sessions = (
        tag_uses.join(catalog.select("tag_id", "tag_name").dropna(), "tag_id")
        .groupBy("session_code")
        .agg(collect_set("tag_name").alias("logged_tags"))
    )
    database_tags = coalesce("logged_tags", array())
    in_api = array_contains("api_tags", col("tag_name"))
    in_database = array_contains(database_tags, col("tag_name"))
    return (
        api_sessions.join(database_sessions, "session_code", "left")
        .withColumn("tag_name", explode(array_union("api_tags", database_tags)))
        .groupBy("tag_name")
        .agg(
            count_if(in_api & in_database).alias("in_both"),
            count_if(~in_database).alias("api_only"),
            count_if(~in_api).alias("database_only"),
            (count_if(in_api & in_database) / count("*")).alias("agreement"),
        )
    )


def reconcile_messages(details: DataFrame, pages: DataFrame) -> DataFrame:
    """Return sessions whose bot message ids differ between the latest details and message pages."""
    bot_message_ids = F.filter(
        "doc.messages", lambda message: has_type(message, BOT_MESSAGE_TYPE)
    )["messageId"]
    dialogues = get_latest_dialogues(
        details,
        detail_schema_with_message_fields("type", "messageId"),
        bot_message_ids.alias("ids"),
    )
    detail_messages = dialogues.select(
        "original_session_code", explode("ids"), lit(True)
    )
    parsed_pages = with_parsed_json(
        pages, page_schema(struct_schema(sessionCode=TEXT, messageId=TEXT))
    )
    page_messages = parsed_pages.select(inline("doc.content"), lit(False))
    in_detail = col("in_detail")
    in_pages = col("in_pages")
    return (
        detail_messages.union(page_messages)
        .toDF("session_code", "message_id", "written")
        .dropna()
        .groupBy("session_code", "message_id")
        .agg(F.max("written").alias("in_detail"), (~F.min("written")).alias("in_pages"))
        .groupBy("session_code")
        .agg(
            count_if(in_detail & in_pages).alias("in_both"),
            count_if(~in_pages).alias("detail_only"),
            count_if(~in_detail).alias("pages_only"),
        )
        .filter(col("detail_only") + col("pages_only") > 0)
    )


def session_source_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the sessions and durations that feed the two reports."""
    items = read_table(spark, data_dir, "conversation_list")
    return reconcile_sessions(items, read_table(spark, data_dir, "user_interaction"))


def tag_source_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the tags reported by the API with those logged in the database."""
    return reconcile_tags(
        read_table(spark, data_dir, "conversation_list"),
        read_table(spark, data_dir, "tag_use"),
        read_table(spark, data_dir, "tag_catalog"),
    )


def message_source_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sessions with bot messages found only in the details or only in the message pages."""
    details = read_table(spark, data_dir, "conversation_details")
    return reconcile_messages(details, read_table(spark, data_dir, "message_pages"))
