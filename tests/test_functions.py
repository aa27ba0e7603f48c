"""Tests for column expressions using hand-written cases. All text is synthetic."""

import random
import re
from decimal import Decimal

import pytest
from pyspark.sql.functions import col, unix_seconds

from tests.inputs import at, make_input_df, make_df, item, make_date
from turnwise.functions.messages import (
    BOT_MESSAGE_TYPE,
    USER_MESSAGE_TYPE,
    answer_names,
    message_contents,
)
from turnwise.functions.numbers import minutes, format_percent, rounded_ratio
from turnwise.functions.tags import outcome, tag_names
from turnwise.functions.text import phrase, strip_markup, words
from turnwise.functions.times import (
    local_date,
    local_hour,
    seconds_between,
    parse_date,
    parse_timestamp,
    utc_date,
    week_start,
)


@pytest.fixture
def check(spark):
    """Return a helper that asserts an expression's result for each (*inputs, expected) case."""

    def assert_expression(expression, schema, cases):
        df = make_df(spark, [case[:-1] for case in cases], schema)
        assert [row[0] for row in df.select(expression).collect()] == [
            c[-1] for c in cases
        ]

    return assert_expression


def test_strip_markup_removes_only_single_line_tags(check):
    cases = [
        ("a<b>c</b>", "ac"),
        ("<<b>>", ">"),
        ("1<2", "1<2"),
        ("<br>", ""),
        (None, None),
        ("<script>run()</script> &amp; $1 \\", "run() &amp; $1 \\"),
        *[
            (f"<a{newline}b><i>", f"<a{newline}b>")
            for newline in "\n\r\u0085\u2028\u2029"
        ],
    ]
    check(strip_markup("text"), "text string", cases)


def test_strip_markup_matches_reference_regex_on_random_text(check):
    rng = random.Random(0)
    alphabet = "<<>>a$\\\n\u2028"
    texts = ["".join(rng.choices(alphabet, k=rng.randint(0, 12))) for _ in range(2000)]
    cases = [(text, re.sub("<[^>\n\u2028]*>", "", text)) for text in texts]
    check(strip_markup("text"), "text string", cases)


def test_strip_markup_handles_a_million_unclosed_brackets(check):
    brackets = "<" * 1_000_000
    check(
        strip_markup("text"),
        "text string",
        [(f"{brackets}\n<b>end", f"{brackets}\nend")],
    )


def test_phrase_normalisation_and_word_tokenisation(check):
    check(
        phrase("text"),
        "text string",
        [(" My\t\r\nVPN  <b>! ", "my vpn <b>!"), (" \n", "")],
    )
    cases = [("<b>Café</b> error 404", ["café", "error", "0"]), (None, [])]
    check(words("text"), "text string", cases)


def test_parse_date_uses_date_prefix_and_ignores_offset(check):
    invalid_dates = [
        "2023-02-29T10:00:00Z",
        "2024-2-9T10:00",
        " 2024-02-09",
        "2024",
        "",
        None,
    ]
    cases = [
        ("2024-02-29T23:30:00-05:00", make_date("02-29")),
        ("2024-02-09junk", make_date("02-09")),
    ]
    check(
        parse_date("text"),
        "text string",
        cases + [(text, None) for text in invalid_dates],
    )


def test_parse_timestamp_requires_valid_iso_timestamp_with_offset(check):
    noon = int(at("03-01 12:00").timestamp())
    cases = [
        ("2024-03-01T12:00:00Z", noon),
        ("2024-03-01T07:00:00.5-05:00", noon),
        ("2024-03-01T12:00:00", None),
        ("2024-03-01T24:00:00Z", None),
        ("2024-03-01T12:00:60Z", None),
        ("2024-03-01T12:00:00Z\n", None),
    ]
    check(unix_seconds(parse_timestamp("text")), "text string", cases)


def test_date_functions_ignore_session_time_zone(check):
    cases = [
        (at("03-01 23:59:59.999999"), make_date("03-01")),
        (at("03-02 00:00"), make_date("03-02")),
    ]
    check(utc_date("sent"), "sent timestamp", cases)
    check(
        week_start("day"),
        "day date",
        [
            (make_date("03-03"), make_date("02-26")),
            (make_date("03-04"), make_date("03-04")),
        ],
    )


def test_local_time_observes_daylight_saving(check):
    date_cases = [
        (at("03-10 04:30"), make_date("03-09")),
        (at("03-11 04:30"), make_date("03-11")),
    ]
    check(local_date("sent"), "sent timestamp", date_cases)
    check(
        local_hour("sent"),
        "sent timestamp",
        [(at("03-10 06:59"), 1), (at("03-10 07:00"), 3)],
    )


def test_seconds_between_floors_both_timestamps(check):
    case = at("03-01 10:00:00.9"), at("03-01 10:00:01.1"), 1
    check(seconds_between("start", "end"), "start timestamp, end timestamp", [case])


def test_rounds_half_away_from_zero_exactly(check):
    cases = [(201, 200, Decimal("1.01")), (-201, 200, Decimal("-1.01"))]
    cases += [(1, 0, None), (None, 2, None)]
    check(rounded_ratio("amount", "n"), "amount long, n long", cases)
    check(
        minutes("seconds"),
        "seconds long",
        [(100, Decimal("1.67")), (-61, Decimal("-1.02"))],
    )


def test_formats_percentages(check):
    cases = [
        (1, 3, "33.33%"),
        (1, 8, "12.5%"),
        (2, 2, "100.0%"),
        (-1, 2, "-50.0%"),
        (0, 2, "0.0%"),
    ]
    cases += [(1, 0, None), (None, 1, None)]
    check(format_percent("part", "whole"), "part long, whole long", cases)


def test_message_contents_filters_by_type_and_preserves_order_and_nulls(check):
    schema = "messages array<struct<type: string, content: string>>"
    messages = [
        ("Text", "a"),
        ("USER_INPUT", "b"),
        None,
        (None, "c"),
        (" TEXT", "d"),
        ("TEXT", None),
    ]
    check(
        message_contents("messages", BOT_MESSAGE_TYPE),
        schema,
        [(messages, ["a", None]), ([], []), (None, None)],
    )
    check(message_contents("messages", USER_MESSAGE_TYPE), schema, [(messages, ["b"])])


def test_answer_names_includes_only_named_answer_responses(check):
    schema = "m struct<nlpResponses: array<struct<responseType: string, responseName: string>>>"
    responses = [
        ("INTENT", "i"),
        ("ANSWER", None),
        None,
        ("answer", "x"),
        ("ANSWER", "a"),
    ]
    check(answer_names(col("m")), schema, [((responses,), ["a"])])


def test_outcome_requires_exact_tag_match(spark):
    agent, resolved = "#connect_to_agent", "#issue_resolved"
    tag_lists = [
        [agent, agent],
        [resolved, None],
        [resolved, agent],
        ["#Issue_Resolved"],
        [],
    ]
    rows = [item("s", None, *tags) for tags in tag_lists] + [
        item("s", None) | {"tags": None}
    ]
    actual = (
        make_input_df(spark, "conversation_list", rows)
        .select(outcome(), tag_names())
        .collect()
    )
    assert list(map(tuple, actual)) == [
        ("agent", [agent]),
        ("contained", [resolved]),
        ("both", [agent, resolved]),
        ("abandoned", ["#Issue_Resolved"]),
        ("abandoned", []),
        ("abandoned", []),
    ]
