"""Boundary tests that run jobs on small inputs and compare with hand-calculated results.

All codes and messages are synthetic.
"""

import pytest

from tests.inputs import (
    FIRST_RUN,
    SECOND_RUN,
    THIRD_RUN,
    at,
    fetch,
    interaction,
    item,
    model_call,
    make_date,
    page,
    write_tables,
)
from turnwise.jobs import discover_jobs

REQUESTED, AGENT, RESOLVED = (
    "#connect_to_agent_requested",
    "#connect_to_agent",
    "#issue_resolved",
)


@pytest.fixture
def check(spark, tmp_path):
    """Return a helper that runs a job on the given tables and checks its rows, ignoring order."""

    def assert_job_output(job: str, expected: list[tuple], **tables: list[dict]):
        result = discover_jobs()[job](spark, write_tables(tmp_path, **tables)).toArrow()
        actual = [tuple(row.values()) for row in result.to_pylist()]
        assert sorted(actual, key=str) == sorted(expected, key=str)

    return assert_job_output


def log(**sessions: list[str]) -> list[dict]:
    return [
        interaction(code, time) for code, times in sessions.items() for time in times
    ]


def make_tag_tables(names: list[str], uses: list[tuple]) -> dict[str, list[dict]]:
    return {
        "tag_catalog": [
            dict(tag_id=tag_id, tag_name=name, removed=tag_id % 2)
            for tag_id, name in enumerate(names)
        ],
        "tag_use": [
            dict(
                tag_use_id=i,
                session_code=code,
                tag_id=names.index(name),
                create_date=at(time),
            )
            for i, (code, name, time) in enumerate(uses)
        ],
    }


def test_peak_concurrency_includes_session_endpoints_and_midnight(check):
    rows = log(
        a=["03-01 10:00", "03-01 11:00"],
        b=["03-01 11:00", "03-02 01:00"],
        c=["03-01 23:00", "03-02 02:00"],
        d=["03-02 09:00"],
    )
    expected = [
        (make_date("03-01"), 2, at("03-01 11:00"), 3),
        (make_date("03-02"), 2, at("03-02 00:00"), 1),
    ]
    check("peak_concurrent_sessions", expected, user_interaction=rows)


def test_funnel_counts_simultaneous_steps_but_not_out_of_order_steps(check):
    uses = [("at once", name, "03-01 10:00") for name in (RESOLVED, AGENT, REQUESTED)]
    uses += [
        ("too early", AGENT, "03-01 09:59:59"),
        ("too early", REQUESTED, "03-01 10:00"),
    ]
    uses += [
        ("late", REQUESTED, "03-01 23:59:30"),
        ("late", RESOLVED, "03-01 23:59:45"),
    ]
    uses += [("late", AGENT, "03-02 00:00:00.5")]
    tables = make_tag_tables([REQUESTED, AGENT, RESOLVED], uses)
    check("escalation_funnel", [(make_date("03-01"), 3, 2, 1, 15.25)], **tables)


def test_repeat_contact_window_includes_168_hours_and_excludes_same_timestamp(check):
    repeat_times = {
        "a": "03-11 00:00",
        "b": "03-11 00:00:00.000001",
        "c": "03-04 00:00",
    }
    rows = [
        interaction(f"{caller}{i}", time, caller_ref=caller)
        for caller, repeat_time in repeat_times.items()
        for i, time in enumerate(["03-04 00:00", repeat_time])
    ]
    expected = [
        (make_date("03-04"), "contained", 1, 1, 1.0),
        (make_date("03-04"), "unlisted", 3, 0, 0.0),
        (make_date("03-11"), "unlisted", 2, 0, 0.0),
    ]
    items = [item("a0", "03-04", RESOLVED)]
    check(
        "repeat_contact_rate", expected, user_interaction=rows, conversation_list=items
    )


def test_seven_day_rolling_window_counts_days_without_sessions(check):
    items = [item("a", "03-01", RESOLVED), item("b", "03-07"), item("c", "03-08")]
    items.append(item("d", "03-15", RESOLVED, AGENT))
    expected = [
        (None, make_date("03-01"), 1, 1, 1, 1.0, None),
        (None, make_date("03-07"), 1, 0, 2, 0.5, None),
        (None, make_date("03-08"), 1, 0, 2, 0.0, 1.0),
        (None, make_date("03-15"), 1, 1, 1, 1.0, 0.0),
    ]
    check("containment_rolling_trend", expected, conversation_list=items)


def test_anomaly_requires_factor_of_two_and_difference_of_five_sessions(check):
    weekly_counts = dict(
        up=[0, 4, 6, 20, 10], small=[4] * 4 + [8], down=[10] * 4 + [5], gone=[5] * 4
    )
    rows = [
        interaction(f"s{i}", f"02-{1 + 7 * week:02} 10:00", channel_name=channel)
        for channel, counts in weekly_counts.items()
        for week, count in enumerate(counts)
        for i in range(count)
    ]
    expected = [
        ("up", make_date("02-29"), 10, 5.0, "surge"),
        ("small", make_date("02-29"), 8, 4.0, "normal"),
        ("down", make_date("02-29"), 5, 10.0, "drop"),
        ("gone", make_date("02-29"), 0, 5.0, "drop"),
    ]
    check("daily_volume_anomalies", expected, user_interaction=rows)


def test_answer_loop_skips_non_bot_messages_and_ends_at_bot_message_without_answer(
    check,
):
    retry = {
        "type": "Text",
        "nlpResponses": [{"responseType": "ANSWER", "responseName": "retry"}],
    }
    messages = [
        None,
        retry,
        {"type": "USER_INPUT"},
        retry,
        retry,
        {"type": "TEXT"},
        retry,
        retry,
    ]
    details = [
        fetch("s", {"messages": messages}),
        fetch("s", {"status": 500}, SECOND_RUN),
    ]
    check("answer_loops", [("s", 2, 5, "retry", 3)], conversation_details=details)


def test_runs_are_compared_only_on_overlapping_dates(check):
    items = [
        item("early", "02-09"),
        item("same", "02-10", "#a", "#b"),
        item("gone", "02-11", "#a"),
    ]
    items.append(item("edited", "02-12", "#a", duration_in_seconds=5))
    second_run_args = [
        ("same", "02-10", "#b", "#a", "#a"),
        ("new", "02-12"),
        ("edited", "02-12", "#b"),
    ]
    items += [
        item(*args, run=SECOND_RUN) for args in [*second_run_args, ("after", "02-13")]
    ]
    expected = [
        (SECOND_RUN, "gone", "removed", None, None, [], ["#a"]),
        (SECOND_RUN, "new", "added", None, None, [], []),
        (SECOND_RUN, "edited", "changed", 5, None, ["#b"], ["#a"]),
    ]
    check("session_changes_between_runs", expected, conversation_list=items)


def test_association_rule_support_and_confidence_thresholds_are_inclusive(check):
    baskets = ["ab", "bbac", "a", "a", "c", "", "", ""]
    items = [item(f"s{i}", "03-01", *basket) for i, basket in enumerate(baskets)]
    expected = [(["a"], "b", 2, 0.5, 2.0), (["b"], "a", 2, 1.0, 2.0)]
    check("tag_association_rules", expected, conversation_list=items)


def test_dominant_sessions_break_ties_by_code_and_report_share_of_daily_total(check):
    one_minute_span = ["03-01 10:00", "03-01 10:01"]
    rows = log(
        c=one_minute_span,
        b=one_minute_span,
        a=one_minute_span,
        z=["03-01 23:57", "03-02 00:02"],
    )
    expected = [
        (make_date("03-01"), 1, "z", 300, 0.625),
        (make_date("03-01"), 2, "a", 60, 0.125),
        (make_date("03-01"), 3, "b", 60, 0.125),
        (make_date("03-02"), 1, "z", 300, 1.0),
    ]
    check("billing_dominant_sessions", expected, user_interaction=rows)


def test_gap_of_exactly_30_minutes_counts_as_active_time(check):
    rows = log(s=["03-01 23:00", "03-01 23:30", "03-02 00:00:01", "03-02 00:00:11"])
    check("billing_active_time", [("s", 2 * 3_611, 1_810, 1)], user_interaction=rows)


def test_billing_by_outcome_bills_session_on_each_active_date(check):
    check(
        "billing_by_outcome",
        [("web", "agent", 1, 240, 6, 2), (None, "unlisted", 1, 0, 0, 1)],
        user_interaction=log(s=["03-01 23:59", "03-02 00:01"], t=["03-01 10:00"]),
        genai_requests_usage=[model_call("s", 2), model_call("s", 3)],
        conversation_list=[item("s", "03-01", AGENT, channel={"name": "web"})],
    )


def test_unbilled_tokens_are_grouped_by_cause(check):
    calls = [("s", 1), (" S", 2), (None, 4), ("other", 8), ("other", None)]
    causes = [
        ("miswritten_session", 1, 2),
        ("no_session", 1, 4),
        ("unknown_session", 2, 8),
    ]
    check(
        "unbilled_token_usage",
        [(make_date("03-01"), *cause) for cause in causes],
        user_interaction=log(s=["03-01 10:00"]),
        genai_requests_usage=[model_call(*call, "03-01 10:00") for call in calls],
    )


def test_tag_audit_flags_misspelt_outcome_tag(check):
    misspelt = "#Issue_Resolved "
    uses = [("s", misspelt, "03-02 10:00"), ("s", misspelt, "03-01 10:00")]
    expected = [
        (0, RESOLVED, False, 0, None, 1, False),
        (1, misspelt, True, 2, at("03-02 10:00"), 1, True),
        (2, "#Other", False, 0, None, 0, False),
    ]
    check(
        "tag_catalog_audit",
        expected,
        **make_tag_tables([RESOLVED, misspelt, "#Other"], uses),
    )


def test_session_version_is_valid_until_a_run_changes_it(check):
    items = [
        item("s", "02-10", "#b", "#a"),
        item("s", "02-10", "#a", "#b", run=SECOND_RUN),
    ]
    items.append(item("s", "02-10", run=THIRD_RUN, satisfaction="5"))
    expected = [
        (
            "s",
            1,
            FIRST_RUN,
            THIRD_RUN,
            "2024-02-10T12:00:00Z",
            None,
            None,
            ["#a", "#b"],
        ),
        ("s", 2, THIRD_RUN, None, "2024-02-10T12:00:00Z", None, "5", []),
    ]
    check("session_version_history", expected, conversation_list=items)


def test_reconciliation_lists_only_sessions_with_mismatched_bot_messages(check):
    def make_detail_row(code, ids):
        return fetch(
            code,
            {"messages": [{"type": "TEXT", "messageId": msg_id} for msg_id in ids]},
        )

    page_messages = [
        dict(sessionCode=code, messageId=msg_id)
        for code, msg_id in ["sa", "sa", "sc", "sd", "ta"]
    ]
    check(
        "message_source_reconciliation",
        [("s", 1, 1, 2)],
        conversation_details=[make_detail_row("s", "ab"), make_detail_row("t", "a")],
        message_pages=[page(0, {"content": page_messages})],
    )
