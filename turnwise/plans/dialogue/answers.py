"""Bot answer metrics: frequency, loops, intent routing and abandonment."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    get,
    inline,
    lit,
    posexplode_outer,
    stack,
    struct,
    transform,
    try_element_at,
    when,
    zip_with,
)

from turnwise.functions.messages import (
    BOT_MESSAGE_TYPE,
    USER_MESSAGE_TYPE,
    answer_names,
    has_type,
)
from turnwise.functions.tags import DEFAULT_TAGS, OutcomeTags, outcome
from turnwise.operators.latest import top_with_share
from turnwise.plans.current import get_latest_dialogues, get_latest_sessions
from turnwise.plans.ingest.answers import (
    build_answer_rows,
    explode_dated_page_items,
    parse_pages,
)
from turnwise.plans.ingest.runs import drop_superseded_rows
from turnwise.sources.schemas import detail_schema_with_message_fields
from turnwise.sources.tables import read_table
from turnwise.storage.scratch import materialize


def get_top_answers(answers: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the answer table's ``top_n`` answers per date, ranked by distinct message count."""
    name, message, session = map(col, ("answer_name", "message_id", "session_code"))
    null = lit(None)
    # Emit one row for each distinct count: messages per answer, sessions per answer, all messages.
    stacked = stack(
        lit(3), name, message, null, name, null, session, null, message, null
    )
    counts = (
        answers.dropna(subset=["answer_name", "message_id"])
        .select("date", stacked.alias("answer_name", "message", "session"))
        .distinct()
        .groupBy("date", "answer_name")
        .agg(count("message").alias("messages"), count("session").alias("sessions"))
    )
    ranked = top_with_share(
        counts, "date", "answer_name", "messages", top_n, "answer_rank"
    )
    return ranked.select(
        "date", "answer_rank", "answer_name", "messages", "sessions", "share"
    )


def find_answer_loops(details: DataFrame, min_repeats: int = 3) -> DataFrame:
    """Find streaks of at least ``min_repeats`` consecutive bot messages with the same answer.

    Streaks are detected within each document's array, so messages are never exploded or sorted.
    """

    def to_bot_turn(message: Column, index: Column) -> Column:
        answer = get(answer_names(message), 0).alias("answer")
        return when(
            has_type(message, BOT_MESSAGE_TYPE),
            struct((index + 1).alias("position"), answer),
        )

    bot_turns = array_compact(transform("doc.messages", to_bot_turn)).alias("turns")
    dialogues = get_latest_dialogues(
        details, detail_schema_with_message_fields("type", "nlpResponses"), bot_turns
    )
    turns = col("turns")

    def find_boundaries(offset: int) -> Column:
        """Return the indexes of turns whose non-null answer differs from the one at ``offset``."""

        def index_if_boundary(turn: Column, index: Column) -> Column:
            is_same_answer = turn["answer"].eqNullSafe(
                get(turns, index + offset)["answer"]
            )
            return when(turn["answer"].isNotNull() & ~is_same_answer, index)

        return array_compact(transform(turns, index_if_boundary))

    def build_streak(first_index: Column, last_index: Column) -> Column:
        return struct(
            turns[first_index]["position"].alias("first_position"),
            turns[last_index]["position"].alias("last_position"),
            turns[first_index]["answer"].alias("answer_name"),
            (last_index - first_index + 1).alias("repeats"),
        )

    streaks = inline(zip_with(find_boundaries(-1), find_boundaries(1), build_streak))
    return dialogues.select("original_session_code", streaks).filter(
        col("repeats") >= min_repeats
    )


def answers_by_intent(details: DataFrame) -> DataFrame:
    """Count the answers in the bot message that directly follows each recognised intent."""
    messages = col("doc.messages")

    def to_exchange(message: Column, index: Column) -> Column:
        reply = get(messages, index + 1)
        return when(
            has_type(message, USER_MESSAGE_TYPE)
            & message["intent"].isNotNull()
            & has_type(reply, BOT_MESSAGE_TYPE),
            struct(
                message["intent"].alias("intent"),
                array_distinct(answer_names(reply)).alias("answers"),
            ),
        )

    dialogues = get_latest_dialogues(
        details,
        detail_schema_with_message_fields("type", "intent", "nlpResponses"),
        array_compact(transform(messages, to_exchange)).alias("exchanges"),
    )
    counts = (
        dialogues.select("original_session_code", inline("exchanges"))
        .select("*", posexplode_outer("answers").alias("answer_no", "answer_name"))
        .groupBy("intent", "answer_name")
        .agg(
            count("*").alias("exchanges"),
            count_distinct("original_session_code").alias("sessions"),
            count_if(coalesce("answer_no", lit(0)) == 0).alias("as_first_answer"),
        )
    )
    intent_exchanges = F.sum("as_first_answer").over(Window.partitionBy("intent"))
    return counts.withColumn("share", col("exchanges") / intent_exchanges).drop(
        "as_first_answer"
    )


def abandonment_by_last_answer(
    details: DataFrame, items: DataFrame, tags: OutcomeTags = DEFAULT_TAGS
) -> DataFrame:
    """Compute the abandonment rate by last answer, for sessions in the conversation list."""
    last_answer_per_message = transform(
        "doc.messages", lambda message: try_element_at(answer_names(message), lit(-1))
    )
    last_answer = try_element_at(array_compact(last_answer_per_message), lit(-1)).alias(
        "answer_name"
    )
    dialogues = get_latest_dialogues(
        details, detail_schema_with_message_fields("nlpResponses"), last_answer
    )
    sessions = get_latest_sessions(
        items, (outcome(tags) == "abandoned").alias("abandoned")
    )
    return (
        dialogues.join(sessions, col("original_session_code") == col("session_code"))
        .groupBy("answer_name")
        .agg(
            count("*").alias("sessions"),
            count_if("abandoned").alias("abandoned_sessions"),
            (count_if("abandoned") / count("*")).alias("abandon_rate"),
        )
    )


def top_answers_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most frequent bot answers per day."""
    pages = parse_pages(read_table(spark, data_dir, "message_pages"))
    answers = materialize(
        build_answer_rows(explode_dated_page_items(pages), [col("run_at")])
    )
    return get_top_answers(drop_superseded_rows(answers))


def answer_loops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return loops where the bot gave the same answer three or more times in a row."""
    return find_answer_loops(read_table(spark, data_dir, "conversation_details"))


def intent_response_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the answer distribution per recognised intent, to help find misrouted intents."""
    return answers_by_intent(read_table(spark, data_dir, "conversation_details"))


def last_answer_before_abandon(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the abandonment rate by the last answer the caller received."""
    details = read_table(spark, data_dir, "conversation_details")
    return abandonment_by_last_answer(
        details, read_table(spark, data_dir, "conversation_list")
    )
