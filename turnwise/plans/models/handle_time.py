"""Predict conversation handle time as a baseline for identifying slow conversations."""

from datetime import date

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_compact,
    coalesce,
    col,
    count,
    exp,
    greatest,
    least,
    lit,
    log,
    log1p,
    size,
    when,
)

from turnwise.functions.times import parse_date
from turnwise.plans.current import get_latest_sessions
from turnwise.plans.models.features import (
    FIRST_SCORED_DATE,
    categorical_term,
    hash_terms,
)
from turnwise.sources.tables import read_table
from turnwise.storage.scratch import materialize

_NUM_FEATURES = 256
_PRIOR_SESSIONS = 10
_DEFAULT_HANDLE_SECONDS = 60.0


def predict_handle_times(
    items: DataFrame, first_scored_date: date = FIRST_SCORED_DATE
) -> DataFrame:
    """Return predicted and actual session seconds from ``first_scored_date`` onwards.

    Only sessions with a positive duration are included. Fits a single-pass ridge regression of log
    duration on earlier sessions, using the channel, the flows entered, and the flow and user
    message counts. Predictions are clipped to the range of training durations.
    """
    flows = coalesce(array_compact("flows_travelled_names"), array())
    flow_count = coalesce(_count("flows_travelled"), size(flows))
    sessions = get_latest_sessions(
        items,
        parse_date("conversation_started_at").alias("date"),
        "duration_in_seconds",
        array_append(flows, categorical_term("channel", "channel.name")).alias(
            "places"
        ),
        log1p(flow_count).alias("log_flows"),
        log1p(coalesce(_count("user_messages"), flow_count)).alias("log_inputs"),
    )
    valid_sessions = materialize(sessions.filter(col("duration_in_seconds") > 0))
    assembler = VectorAssembler(
        inputCols=["features", "log_flows", "log_inputs"], outputCol="all"
    )
    features_df = assembler.transform(
        hash_terms(valid_sessions, col("places"), _NUM_FEATURES)
    )
    training_df = features_df.filter(col("date") < first_scored_date)
    training_df = training_df.withColumn("label", log("duration_in_seconds"))
    scoring_df = features_df.filter(col("date") >= first_scored_date)

    training_count, min_label, max_label = training_df.agg(
        count("*"), F.min("label"), F.max("label")
    ).first()
    if training_count == 0:
        predicted_seconds = lit(_DEFAULT_HANDLE_SECONDS)
    elif min_label == max_label:
        predicted_seconds = exp(lit(min_label))
    else:
        estimator = LinearRegression(
            featuresCol="all",
            regParam=_PRIOR_SESSIONS / training_count,
            standardization=False,
            solver="normal",
        )
        scoring_df = estimator.fit(training_df).transform(scoring_df)
        predicted_seconds = exp(
            least(greatest("prediction", lit(min_label)), lit(max_label))
        )
    return scoring_df.select(
        "session_code",
        "duration_in_seconds",
        predicted_seconds.alias("predicted_seconds"),
    )


def _count(column: str) -> Column:
    """Parse a count that the API sends as a string; return null if it is invalid or negative."""
    parsed = col(column).try_cast("long")
    return when(parsed >= 0, parsed)


def handle_time_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the predicted and actual handle time of each recent conversation."""
    return predict_handle_times(read_table(spark, data_dir, "conversation_list"))
