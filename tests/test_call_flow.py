"""Tests for the daily call-flow rules against hand-computed results."""

import pytest

from tests.comparing import to_sorted_tuples
from tests.inputs import make_input_df, item, make_date, write_tables
from turnwise.functions.tags import OutcomeTags
from turnwise.plans.call_flow.report import (
    call_flow_daily_report,
    build_call_flow_report,
)
from turnwise.plans.ingest.runs import get_dated_items
from turnwise.plans.ingest.tags import TAGS_TABLE, build_tag_rows

AGENT, RESOLVED, REQUESTED = (
    "#connect_to_agent",
    "#issue_resolved",
    "#connect_to_agent_requested",
)


@pytest.fixture
def report(spark):
    def build_report(*items, **options):
        tags_df = build_tag_rows(
            get_dated_items(make_input_df(spark, "conversation_list", list(items)))
        )
        return build_call_flow_report(tags_df, **options)

    return build_report


def test_computes_metrics_for_typical_day(report):
    report_df = report(
        item("a", "03-01", REQUESTED, AGENT, AGENT, duration_in_seconds=100),
        item(
            "b",
            "03-01",
            RESOLVED,
            duration_in_seconds=30,
            flows_travelled_names=["x", "y"],
        ),
        item("b", "03-01", duration_in_seconds=60),
        item(
            "c", "03-01", "#app_cant_open", "#app_cant_open", "#genesys_call_drop", None
        ),
    )
    assert to_sorted_tuples(report_df) == [
        (make_date("03-01"), 3, 1, "33.33%", 1, 1, "33.33%", 0.89, 1, 2)
    ]


def test_session_with_both_outcomes_makes_abandoned_count_negative(report):
    report_df = report(item("a", "03-01", AGENT, RESOLVED))
    assert to_sorted_tuples(report_df) == [
        (make_date("03-01"), 1, -1, "-100.0%", 1, 1, "100.0%", None, 0, 0)
    ]


def test_outcome_metrics_are_null_on_day_without_outcome_tags(report):
    report_df = report(item("a", "03-01", REQUESTED, duration_in_seconds=60))
    assert to_sorted_tuples(report_df) == [
        (make_date("03-01"), 1, None, None, None, None, None, 1.0, 1, 0)
    ]


def test_null_session_codes_form_one_session_not_counted_as_offered(report):
    report_df = report(*[item(None, "03-01", AGENT, duration_in_seconds=60)] * 2)
    assert to_sorted_tuples(report_df) == [
        (make_date("03-01"), 0, -1, None, 1, 0, None, None, 0, 0)
    ]


def test_first_date_and_tag_names_are_configurable(report):
    items = item("a", "02-05", "#human"), item("b", "02-06", "#human", "#closed")
    columns = ["record_date", "ivr_agent_offered", "by_design"]
    assert to_sorted_tuples(report(*items), *columns) == [(make_date("02-06"), None, 0)]
    custom_df = report(
        *items,
        first_date=make_date("02-01"),
        tags=OutcomeTags("#human", by_design=("#closed",))
    )
    assert to_sorted_tuples(custom_df, *columns) == [
        (make_date("02-05"), 1, 0),
        (make_date("02-06"), 1, 1),
    ]


def test_flattened_tags_are_written_without_sorting(spark, tmp_path, sorted_writes):
    items = [item("a", "02-10", AGENT, REQUESTED), item("b", "02-11", RESOLVED)]
    report_df = call_flow_daily_report(
        spark, write_tables(tmp_path, conversation_list=items)
    )
    assert to_sorted_tuples(report_df, "record_date", "caller_requested") == [
        (make_date("02-10"), 1),
        (make_date("02-11"), 0),
    ]
    assert not sorted_writes[TAGS_TABLE]
