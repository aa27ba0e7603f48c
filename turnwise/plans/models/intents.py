"""Naive Bayes intent classifier for cross-checking the bot's intent recognition."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    coalesce,
    col,
    concat,
    count,
    explode,
    inline,
    lit,
    log,
    log1p,
    min_by,
    size,
    struct,
    transform,
    unix_micros,
    when,
)

from turnwise.functions.messages import USER_MESSAGE_TYPE, has_type
from turnwise.functions.text import words
from turnwise.plans.current import get_latest_dialogues
from turnwise.plans.models.features import bigrams
from turnwise.sources.schemas import detail_schema_with_message_fields
from turnwise.sources.tables import read_table
from turnwise.storage.scratch import materialize


def extract_labelled_inputs(details: DataFrame) -> DataFrame:
    """Return each session's user inputs that have non-null content and a recognised intent."""

    def to_labelled_input(message: Column, index: Column) -> Column:
        intent = message["intent"].alias("intent")
        content = message["content"].alias("content")
        is_valid = (
            has_type(message, USER_MESSAGE_TYPE)
            & intent.isNotNull()
            & content.isNotNull()
        )
        return when(is_valid, struct((index + 1).alias("position"), intent, content))

    inputs = array_compact(transform("doc.messages", to_labelled_input)).alias("inputs")
    dialogues = get_latest_dialogues(
        details, detail_schema_with_message_fields("type", "content", "intent"), inputs
    )
    return dialogues.select("original_session_code", "run_at", inline("inputs"))


def predict_intents(details: DataFrame, smoothing: float = 0.02) -> DataFrame:
    """Predict intents for the latest run's inputs with naive Bayes trained on earlier runs.

    The only features are unigrams and bigrams of the content. Inputs whose prediction differs from
    the bot's intent are worth reviewing. The prediction is null if there is no training data.

    The model is a DataFrame of term counts per intent, so there is no limit on the number of
    intents or the vocabulary size. Each input gets the most likely intent among those it shares a
    term with, falling back to the most frequent intent.
    """
    latest_run = details.agg(F.max(unix_micros("run_at"))).first()[0]
    is_latest_run = unix_micros("run_at") == lit(latest_run)
    inputs = (
        extract_labelled_inputs(details)
        .withColumn("words", words("content"))
        .drop("content")
    )
    inputs = materialize(inputs)
    training_inputs = inputs.filter(~is_latest_run)
    scoring_inputs = inputs.filter(is_latest_run)

    terms = array_distinct(concat("words", bigrams("words")))
    intent_terms = training_inputs.select("intent", explode(terms).alias("term"))
    term_counts = materialize(intent_terms.groupBy("term", "intent").count())
    intent_aggs = [count("*").alias("examples"), F.sum(size(terms)).alias("terms")]
    intent_totals = materialize(training_inputs.groupBy("intent").agg(*intent_aggs))
    vocab_size = term_counts.select("term").distinct().count()
    most_frequent_intent = intent_totals.agg(
        min_by("intent", struct(-col("examples"), "intent"))
    ).first()[0]

    unseen_log_prob = log(smoothing / (col("terms") + smoothing * vocab_size))
    log_score = log("examples") + size(terms) * unseen_log_prob + col("evidence")
    predictions = (
        scoring_inputs.select("words")
        .distinct()
        .withColumn("term", explode(terms))
        .join(term_counts, "term")
        .groupBy("words", "intent")
        .agg(
            F.sum(log1p(col("count") / smoothing).cast("decimal(18,9)")).alias(
                "evidence"
            )
        )
        .join(intent_totals, "intent")
        .groupBy("words")
        .agg(min_by("intent", struct(-log_score, "intent")).alias("likeliest"))
    )
    predicted_intent = coalesce("likeliest", lit(most_frequent_intent)).alias(
        "predicted_intent"
    )
    with_predictions = scoring_inputs.join(materialize(predictions), "words", "left")
    return with_predictions.select(
        "original_session_code", "position", "intent", predicted_intent
    )


def intent_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest run's user inputs with the bot's intent and the predicted intent."""
    return predict_intents(read_table(spark, data_dir, "conversation_details"))
