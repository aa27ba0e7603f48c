"""Tests for the billing rules against hand-computed results."""

import pytest

from tests.comparing import assert_same_rows, to_sorted_tuples
from tests.inputs import make_input_df, interaction, model_call, make_date
from turnwise.plans.billing.corrections import (
    CORRECTIONS_TABLE,
    write_and_correct_billing_report,
    flag_late_arrivals,
)
from turnwise.plans.billing.report import BILLING_TABLE, build_billing_report
from turnwise.plans.billing.tokens import attribute_requests
from turnwise.storage.warehouse import Warehouse


@pytest.fixture
def inputs(spark):
    def make_inputs(interactions, calls=()):
        usage_df = make_input_df(spark, "genai_requests_usage", list(calls))
        return make_input_df(spark, "user_interaction", interactions), usage_df

    return make_inputs


def test_session_is_billed_in_full_on_each_of_its_dates(inputs):
    interactions = [
        interaction("night", "03-01 23:59:00"),
        interaction("night", "03-01 23:59:00"),
        interaction("night", "03-02 00:00:40", user_sent=0),
        interaction("short", "03-01 10:00:00"),
    ]
    calls = [
        model_call("night", 10),
        model_call("night", 11),
        model_call("night", None),
    ]
    assert to_sorted_tuples(
        build_billing_report(
            *inputs(interactions, [*calls, model_call("unknown", 500)])
        )
    ) == [
        (make_date("03-01"), 1.67, 11.0, 2, 3, 0.84, 1.5),
        (make_date("03-02"), 1.67, 11.0, 1, None, 1.67, None),
    ]


def test_null_session_codes_are_billed_as_one_session_but_not_counted(inputs):
    interactions = [interaction(None, "03-01 10:00"), interaction(None, "03-01 10:02")]
    interactions.append(interaction("undated", None))
    report_df = build_billing_report(*inputs(interactions, [model_call(None, 10)]))
    assert to_sorted_tuples(report_df) == [
        (make_date("03-01"), 2.0, None, 0, 2, None, None)
    ]


def test_flags_only_rows_more_than_one_hour_late(inputs):
    times = ["03-01 12:00", "03-01 11:00", "03-01 10:59:59.999999", None, "03-01 13:00"]
    flagged_df = flag_late_arrivals(
        inputs([interaction("s", time) for time in times])[0]
    )
    flags = [late for _, late in to_sorted_tuples(flagged_df, "interaction_id", "late")]
    assert flags == [False, False, True, False]


def test_correction_overwrites_only_affected_date_partitions(
    inputs, warehouse, monkeypatch
):
    interactions = [
        interaction("late", "03-02 00:00"),
        interaction("other", "03-09 12:00"),
        interaction("late", "03-01 23:00"),
    ]
    written_days = []
    original_replace = Warehouse.replace_partitions

    def spy_replace_partitions(self, table, df, partition_by):
        written_days.append({row.record_date.day for row in df.collect()})
        original_replace(self, table, df, partition_by)

    monkeypatch.setattr(Warehouse, "replace_partitions", spy_replace_partitions)
    write_and_correct_billing_report(*inputs(interactions), warehouse)
    assert written_days == [{2, 9}, {1, 2}]
    assert_same_rows(
        warehouse.read_report(BILLING_TABLE),
        build_billing_report(*inputs(interactions)),
    )
    columns = [
        "record_date",
        "old_total_duration_minutes",
        "total_duration_minutes",
        "changed",
    ]
    assert to_sorted_tuples(warehouse.read(CORRECTIONS_TABLE), *columns) == [
        (make_date("03-01"), None, 60.0, True),
        (make_date("03-02"), 0.0, 60.0, True),
        (make_date("03-09"), 0.0, 0.0, False),
    ]


def test_model_call_is_attributed_to_latest_user_message_as_of_call_time(inputs):
    interactions = [
        interaction("s", "03-01 10:00", interaction_id=1),
        interaction("s", "03-01 10:00", interaction_id=2),
        interaction("s", "03-01 10:00:01", user_sent=0),
        interaction(None, "03-01 09:00"),
    ]
    call_specs = [("s", "03-01 09:59"), ("s", "03-01 10:00"), ("s", "03-01 10:00:01.5")]
    call_specs += [("s", None), (None, "03-01 10:00")]
    calls = [model_call(session_code, 1, time) for session_code, time in call_specs]
    actual = to_sorted_tuples(attribute_requests(*inputs(interactions, calls)))
    unmatched = (None, None)
    assert [row[-2:] for row in actual] == [
        unmatched,
        (2, 0.0),
        (2, 1.5),
        unmatched,
        unmatched,
    ]
