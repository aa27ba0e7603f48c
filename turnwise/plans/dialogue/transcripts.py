"""Conversation transcripts and repeated requests from the interaction log."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    concat_ws,
    count,
    floor,
    sort_array,
    struct,
    timestamp_micros,
    when,
)

from turnwise.functions.text import strip_markup
from turnwise.functions.times import utc_date
from turnwise.operators.ordered import with_position
from turnwise.plans.interactions import (
    INTERACTION_ORDER,
    is_from_user,
    filter_timestamped_session_rows,
)
from turnwise.sources.tables import read_table


def paginate_transcripts(interactions: DataFrame, page_size: int = 100) -> DataFrame:
    """Split each session's messages into chronological pages of ``page_size``, stripping markup."""
    speaker = (
        when(is_from_user(), "user: ")
        .when(col("user_sent") == 0, "bot: ")
        .otherwise("other: ")
    )
    line = concat_ws("", speaker, strip_markup("text")).alias("line")
    lines = filter_timestamped_session_rows(interactions).select(
        "session_code", *INTERACTION_ORDER, line
    )
    numbered_lines = with_position(
        lines, ["session_code"], INTERACTION_ORDER, "position"
    )
    page_no = (floor(col("position") / page_size) + 1).cast("int")
    return numbered_lines.groupBy("session_code", page_no.alias("page_no")).agg(
        timestamp_micros(F.min("micros")).alias("started_at"),
        sort_array(collect_list(struct("position", "line")))["line"].alias("lines"),
    )


def find_repeated_requests(interactions: DataFrame) -> DataFrame:
    """Find user messages repeated within the same session and UTC date, ignoring markup."""
    return (
        filter_timestamped_session_rows(
            interactions.filter(is_from_user() & col("text").isNotNull())
        )
        .groupBy(
            utc_date("create_date").alias("record_date"),
            "session_code",
            strip_markup("text").alias("text"),
        )
        .agg(
            count("*").alias("text_request"),
            F.min("create_date").alias("first_at"),
            F.max("create_date").alias("last_at"),
        )
        .filter(col("text_request") > 1)
    )


def session_transcripts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return readable transcripts in pages of 100 lines, to keep very long sessions manageable."""
    return paginate_transcripts(read_table(spark, data_dir, "user_interaction"))


def repeated_user_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return repeated user requests, which indicate user friction and duplicate billing."""
    return find_repeated_requests(read_table(spark, data_dir, "user_interaction"))
