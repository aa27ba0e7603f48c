"""Tests for model accuracy on held-out data and for data leakage.

All user inputs in this module are synthetic.
"""

from datetime import timedelta
from itertools import product

import numpy as np
import pytest
from pyspark.sql.functions import col, collect_list, when

from tests.comparing import to_sorted_tuples, values
from tests.inputs import SECOND_RUN, fetch, make_input_df, make_df, item, make_date
from turnwise.functions.times import parse_date
from turnwise.plans.current import get_latest_sessions
from turnwise.plans.dialogue.not_understood import count_unrecognised_phrases
from turnwise.plans.interactions import count_daily_sessions
from turnwise.plans.models.escalation import escalation_prediction, predict_escalations
from turnwise.plans.models.features import FIRST_SCORED_DATE
from turnwise.plans.models.forecast import (
    LAST_TRAINING_DATE,
    forecast_volumes,
    session_volume_forecast,
)
from turnwise.plans.models.handle_time import (
    handle_time_regression,
    predict_handle_times,
)
from turnwise.plans.models.intents import intent_classifier, predict_intents
from turnwise.plans.models.topics import (
    NO_TOPIC,
    assign_topics,
    unrecognised_input_topics,
)
from turnwise.sources.tables import read_table


def override_scored_rows(items_df, **columns):
    is_scored = parse_date("conversation_started_at") >= FIRST_SCORED_DATE
    return items_df.withColumns(
        {
            name: when(is_scored, value).otherwise(col(name))
            for name, value in columns.items()
        }
    )


def make_conversation_body(*inputs):
    messages = [
        {"type": "USER_INPUT", "content": text, "intent": intent}
        for text, intent in inputs
    ]
    return {"messages": [None, *messages]}


def test_escalation_auc_beats_random_baseline(spark, large_dir):
    scored = escalation_prediction(spark, large_dir).toArrow().to_pandas()
    num_positive = scored.escalated.sum()
    num_negative = (~scored.escalated).sum()
    rank_sum = scored.probability.rank()[scored.escalated].sum()
    auc = (rank_sum - num_positive * (num_positive + 1) / 2) / (
        num_positive * num_negative
    )
    assert auc >= 0.6


def test_escalation_score_uses_only_session_start_features(spark, odd_dir):
    items_df = read_table(spark, odd_dir, "conversation_list")
    altered_df = override_scored_rows(
        items_df, tags=None, flows_travelled_names=None, satisfaction="1"
    )
    before, after = (
        dict(to_sorted_tuples(predict_escalations(df), "session_code", "probability"))
        for df in (items_df, altered_df)
    )
    assert before and all(0 <= probability <= 1 for probability in before.values())
    assert after == pytest.approx(before)


def test_handle_time_model_beats_training_median_baseline(spark, large_dir):
    day = parse_date("conversation_started_at").alias("day")
    items_df = read_table(spark, large_dir, "conversation_list")
    durations_df = get_latest_sessions(items_df, day, "duration_in_seconds").where(
        "duration_in_seconds > 0"
    )
    median = np.median(
        values(
            durations_df.where(col("day") < FIRST_SCORED_DATE), "duration_in_seconds"
        )
    )
    scored = handle_time_regression(spark, large_dir).toArrow().to_pandas()

    def mean_abs_log_error(predicted):
        return np.abs(np.log(predicted / scored.duration_in_seconds)).mean()

    assert mean_abs_log_error(scored.predicted_seconds) <= 0.9 * mean_abs_log_error(
        median
    )


def test_handle_time_prediction_has_no_target_leakage(spark, odd_dir):
    items_df = read_table(spark, odd_dir, "conversation_list")
    altered_df = override_scored_rows(
        items_df, duration_in_seconds=col("duration_in_seconds") * 7
    )
    before, after = (
        dict(
            to_sorted_tuples(
                predict_handle_times(df), "session_code", "predicted_seconds"
            )
        )
        for df in (items_df, altered_df)
    )
    assert before and all(0 < seconds < np.inf for seconds in before.values())
    assert after == pytest.approx(before)


def test_sessions_are_scored_without_training_data(spark):
    items_df = make_input_df(
        spark, "conversation_list", [item("s", "03-11", duration_in_seconds=5)]
    )
    assert to_sorted_tuples(predict_escalations(items_df)) == [("s", False, 0.5)]
    assert to_sorted_tuples(predict_handle_times(items_df)) == [("s", 5, 60.0)]
    details_df = make_input_df(
        spark,
        "conversation_details",
        [fetch("s", make_conversation_body(("hello", "greet")))],
    )
    assert to_sorted_tuples(predict_intents(details_df)) == [("s", 2, "greet", None)]


def test_predicted_intents_match_bot_labels_on_most_new_inputs(spark, large_dir):
    scored = intent_classifier(spark, large_dir).toArrow().to_pandas()
    assert (scored.intent == scored.predicted_intent).mean() >= 0.7


def test_intent_classifier_trains_on_earlier_runs_only(spark):
    train_body = make_conversation_body(
        ("reset my password", "password"), ("the printer is jammed", "printer")
    )
    test_body = make_conversation_body(
        ("password reset", "printer"), ("password reset", "novel"), ("", "novel")
    )
    rows = [fetch("old", train_body), fetch("new", test_body, SECOND_RUN)]
    predictions = to_sorted_tuples(
        predict_intents(make_input_df(spark, "conversation_details", rows))
    )
    assert [row[-1] for row in predictions[:2]] == ["password", "password"]
    assert predictions[2][-1] in ("password", "printer")


def test_forecast_beats_channel_mean_baseline(spark, large_dir):
    volumes = (
        count_daily_sessions(read_table(spark, large_dir, "user_interaction"))
        .toArrow()
        .to_pandas()
    )
    train = volumes[volumes.record_date <= LAST_TRAINING_DATE]
    num_days = (LAST_TRAINING_DATE - train.record_date.min()).days + 1
    means = train.groupby("channel_name").sessions.sum() / num_days
    forecast = session_volume_forecast(spark, large_dir).toArrow().to_pandas()
    assert len(forecast) == 14 * len(means)
    abs_error = (forecast.forecast_sessions - forecast.actual_sessions).abs().sum()
    assert (
        abs_error
        <= 0.7
        * (forecast.channel_name.map(means) - forecast.actual_sessions).abs().sum()
    )


def test_forecast_captures_weekly_seasonality_without_lookahead(spark):
    days = [make_date("03-24") - timedelta(offset) for offset in range(28)]
    rows = [("web", day, 10 if day.weekday() > 4 else 100) for day in days]
    rows += [
        ("web", make_date("03-25"), 9999),
        ("rare", make_date("03-24"), 1),
        ("new", make_date("03-26"), 5),
    ]
    volumes_df = make_df(
        spark, rows, "channel_name string, record_date date, sessions long"
    )
    forecast = to_sorted_tuples(forecast_volumes(volumes_df, days_ahead=7))
    assert [row[0] for row in forecast] == ["rare"] * 7 + ["web"] * 7
    assert [row[2] for row in forecast[7:]] == [9999, 0, 0, 0, 0, 0, 0]
    assert [row[3] for row in forecast] == pytest.approx([0] * 7 + [100] * 5 + [10] * 2)


def test_forecast_handles_less_than_one_week_of_history(spark):
    rows = [("web", make_date("03-24"), 8)]
    volumes_df = make_df(
        spark, rows, "channel_name string, record_date date, sessions long"
    )
    assert values(forecast_volumes(volumes_df), "forecast_sessions") == [8.0] * 14


def test_phrases_about_different_subjects_get_different_topics(spark):
    subjects = map(
        str.split, ["parking permit garage", "salary payslip bonus", "lunch menu soup"]
    )
    groups = [
        {
            f"{prefix} {first} {second}"
            for first in words
            for second in words
            for prefix in ("my", "hi")
        }
        for words in subjects
    ]
    rows = [(phrase, 1) for phrase in sorted({"hello?", "123"}.union(*groups))]
    topics_df = assign_topics(make_df(spark, rows, "phrase string, inputs long"))
    topic_rows = topics_df.groupBy("topic_id").agg(collect_list("phrase")).collect()
    phrases_by_topic = {topic: set(phrases) for topic, phrases in topic_rows}
    assert phrases_by_topic.pop(NO_TOPIC) == {"hello?", "123"}
    assert sorted(phrases_by_topic.values(), key=min) == sorted(groups, key=min)


def test_frequent_phrase_with_rare_words_gets_its_own_topic(spark):
    names = ["".join(letters) for letters in product("bcdfghjkl", repeat=3)]
    subjects = ["parking permit", "salary payslip"]
    rows = [(f"{subject} {name}", 1) for subject in subjects for name in names]
    phrases_df = make_df(
        spark, [*rows, ("zebra crossing", 100_000)], "phrase string, inputs long"
    )
    topic_by_phrase = dict(
        to_sorted_tuples(assign_topics(phrases_df), "phrase", "topic_id")
    )
    assert len(names) > 500 and NO_TOPIC not in topic_by_phrase.values()
    assert topic_by_phrase.pop("zebra crossing") not in topic_by_phrase.values()


def test_classifier_distinguishes_thousands_of_intents(spark):
    names = ["".join(letters) for letters in product("bcdfghjklmnpq", repeat=3)]
    body = make_conversation_body(*[(f"{name[:2]} {name}", name) for name in names])
    rows = [fetch("a", body), fetch("b", body, SECOND_RUN)]
    details_df = make_input_df(spark, "conversation_details", rows)
    assert to_sorted_tuples(
        predict_intents(details_df), "intent", "predicted_intent"
    ) == list(zip(names, names))


@pytest.mark.parametrize("folder", ["odd_dir", "sample_dir"])
def test_topics_account_for_every_unrecognised_input(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    phrases_df = count_unrecognised_phrases(
        read_table(spark, data_dir, "conversation_details")
    )
    topics_df = unrecognised_input_topics(spark, data_dir)
    assert sum(values(topics_df, "inputs")) == sum(values(phrases_df, "inputs")) > 0
