"""Metrics for user inputs that the bot did not recognise."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    desc,
    explode,
    size,
    try_divide,
)

from turnwise.functions.messages import USER_MESSAGE_TYPE, has_type, unexpected_inputs
from turnwise.functions.text import phrase
from turnwise.functions.times import parse_date
from turnwise.operators.latest import top_per_group
from turnwise.plans.current import get_latest_dialogues, get_latest_sessions
from turnwise.sources.schemas import detail_schema_with_message_fields
from turnwise.sources.tables import read_table


def compute_unrecognised_rates(details: DataFrame, items: DataFrame) -> DataFrame:
    """Compute the unrecognised input rate per date and channel, for the sessions in ``items``."""
    user_inputs = F.filter(
        "doc.messages", lambda message: has_type(message, USER_MESSAGE_TYPE)
    )
    dialogues = get_latest_dialogues(
        details,
        detail_schema_with_message_fields("type", "isNe"),
        size(user_inputs).alias("inputs"),
        size(unexpected_inputs("doc.messages")).alias("unexpected"),
    )
    sessions = get_latest_sessions(
        items,
        parse_date("conversation_started_at").alias("record_date"),
        col("channel.name").alias("channel_name"),
    )
    return (
        dialogues.join(sessions, col("original_session_code") == col("session_code"))
        .dropna(subset="record_date")
        .groupBy("record_date", "channel_name")
        .agg(
            count("*").alias("sessions"),
            F.sum("inputs").alias("user_inputs"),
            F.sum("unexpected").alias("not_expected"),
            count_if(col("unexpected") > 0).alias("affected_sessions"),
        )
        .withColumn("not_expected_rate", try_divide("not_expected", "user_inputs"))
    )


def count_unrecognised_phrases(details: DataFrame) -> DataFrame:
    """Count unrecognised inputs and their distinct sessions per normalised ``phrase``."""
    utterances = unexpected_inputs("doc.messages")["content"].alias("said")
    return (
        get_latest_dialogues(
            details,
            detail_schema_with_message_fields("type", "isNe", "content"),
            utterances,
        )
        .select("original_session_code", explode("said").alias("content"))
        .withColumn("phrase", phrase("content"))
        .filter(col("phrase") != "")
        .groupBy("phrase")
        .agg(
            count("*").alias("inputs"),
            count_distinct("original_session_code").alias("sessions"),
        )
    )


def get_top_unrecognised_phrases(details: DataFrame, top_n: int = 100) -> DataFrame:
    """Return the ``top_n`` unrecognised phrases, ranked by session count."""
    order_by = [desc("sessions"), desc("inputs"), "phrase"]
    top_phrases = count_unrecognised_phrases(details).orderBy(*order_by).limit(top_n)
    ranked = top_per_group(top_phrases, [], order_by, top_n, "phrase_rank")
    return ranked.select("phrase_rank", "phrase", "inputs", "sessions")


def not_expected_rate_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily rate of unrecognised user inputs per channel."""
    details = read_table(spark, data_dir, "conversation_details")
    return compute_unrecognised_rates(
        details, read_table(spark, data_dir, "conversation_list")
    )


def top_unrecognised_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 100 most common unrecognised phrases."""
    return get_top_unrecognised_phrases(
        read_table(spark, data_dir, "conversation_details")
    )
