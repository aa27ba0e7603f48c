"""Predict from the start of a conversation whether it will be escalated to an agent."""

from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, concat, count, count_if, lit, weekday

from turnwise.functions.tags import DEFAULT_TAGS, OutcomeTags, has_tag
from turnwise.functions.text import words
from turnwise.functions.times import local_date, local_hour, parse_date, parse_timestamp
from turnwise.plans.current import get_latest_sessions
from turnwise.plans.models.features import (
    FIRST_SCORED_DATE,
    categorical_term,
    hash_terms,
)
from turnwise.sources.tables import read_table
from turnwise.storage.scratch import materialize

_NUM_FEATURES = 2**14
# L2 regularisation strength, expressed as an equivalent number of training sessions.
_PRIOR_SESSIONS = 10


def predict_escalations(
    items: DataFrame,
    first_scored_date: date = FIRST_SCORED_DATE,
    tags: OutcomeTags = DEFAULT_TAGS,
) -> DataFrame:
    """Return escalation probabilities and actual outcomes from ``first_scored_date`` onwards.

    Fits a logistic regression on earlier sessions, using the words of the first user message, the
    channel, and the local hour and weekday. Falls back to the smoothed base rate if the training
    set has fewer than two classes.
    """
    started_at = parse_timestamp("conversation_started_at")
    context_terms = array(
        categorical_term("channel", "channel.name"),
        categorical_term("hour", local_hour(started_at)),
        categorical_term("weekday", weekday(local_date(started_at))),
    )
    sessions = get_latest_sessions(
        items,
        parse_date("conversation_started_at").alias("date"),
        has_tag(tags.agent).alias("escalated"),
        concat(words("user_message"), context_terms).alias("opening"),
    )
    features_df = hash_terms(materialize(sessions), col("opening"), _NUM_FEATURES)
    training_df = features_df.filter(col("date") < first_scored_date)
    scoring_df = features_df.filter(col("date") >= first_scored_date)

    training_count, escalated_count = training_df.agg(
        count("*"), count_if("escalated")
    ).first()
    if escalated_count in (0, training_count):
        probability = lit((escalated_count + 1) / (training_count + 2))
    else:
        estimator = LogisticRegression(
            regParam=_PRIOR_SESSIONS / training_count,
            standardization=False,
            maxIter=30,
            tol=1e-4,
        )
        model = estimator.fit(
            training_df.withColumn("label", col("escalated").cast("double"))
        )
        scoring_df = model.transform(scoring_df)
        probability = vector_to_array("probability")[1]
    return scoring_df.select(
        "session_code", "escalated", probability.alias("probability")
    )


def escalation_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each recent conversation is escalated to an agent."""
    return predict_escalations(read_table(spark, data_dir, "conversation_list"))
