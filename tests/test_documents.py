"""Tests for JSON response parsing and field discovery. The malformed inputs are synthetic."""

from tests.comparing import to_sorted_tuples
from tests.inputs import SECOND_RUN, fetch, make_input_df
from turnwise.operators.documents import to_column_name, to_field_name, with_parsed_json
from turnwise.plans.ingest.field_discovery import discover_fields
from turnwise.sources.schemas import DETAIL_DOCUMENT


def parse(spark, bodies):
    details_df = make_input_df(
        spark, "conversation_details", [fetch("s", body) for body in bodies]
    )
    return [row.doc for row in with_parsed_json(details_df, DETAIL_DOCUMENT).collect()]


def test_body_parses_to_null_unless_single_json_object(spark):
    bodies = [
        None,
        "",
        " ",
        "null",
        "1",
        "[]",
        "[{}]",
        "{",
        "{}}",
        "{} x",
        "{}{}",
        "{},{}",
        "{},",
    ]
    bodies += [
        "{'a': 1}",
        '{"a": NaN}',
        '{"a": 01}',
        '{"sessionCode": "s", "x": [',
        "<html>",
    ]
    bodies += ['{"messages":[]}],"x":[1', '{"sessionCode":"a"}],"closed":true} junk']
    bodies += ["{},{}]} junk", '{},{}],"x":[1', '{}],"values":[{}', '{},{"end":true}]}']
    assert parse(spark, bodies) == [None] * len(bodies)


def test_parsing_tolerates_unknown_missing_and_mistyped_fields(spark):
    bodies = [
        ' {"sessionCode": "\\u0041", "new": [1]}\n',
        '{"channel": 7, "sessionCode": "A"}',
    ]
    assert [tuple(doc) for doc in parse(spark, bodies)] == [("A", None, None)] * 2
    assert tuple(parse(spark, ["{}"])[0]) == (None, None, None)


def test_converts_between_field_and_column_names():
    assert to_column_name("deliveredAt") == "delivered_at"
    assert to_field_name("delivered_at") == "deliveredAt"
    assert to_column_name("odd name.`") == "odd_name__"


def test_discovery_widens_numeric_types_and_stops_at_mixed_types(spark):
    bodies = [
        {"n": 1, "x": 1, "mixed": {"below": 1}, "none": None},
        {"n": 2, "x": 0.5, "mixed": 3},
    ]
    details_df = make_input_df(
        spark, "conversation_details", [fetch("s", body) for body in bodies]
    )
    actual = to_sorted_tuples(discover_fields(details_df), "field_path", "field_type")
    assert actual == [("mixed", "string"), ("n", "long"), ("x", "double")]


def test_discovery_traverses_mixed_type_arrays_and_tracks_first_run_per_field(spark):
    rows = [
        fetch("s", {"list": [{"a": True}, 1]}),
        fetch("s", {"list": [{"b": "text"}, 1]}),
        fetch("s", {"list": [], "added": {}}, SECOND_RUN),
    ]
    fields_df = discover_fields(make_input_df(spark, "conversation_details", rows))
    assert to_sorted_tuples(
        fields_df.selectExpr("field_path", "field_type", "run_at = first_run_at")
    ) == [
        ("added", "object", True),
        ("list", "array", False),
        ("list", "array", True),
        ("list.a", "boolean", True),
        ("list.b", "string", True),
    ]


def test_discovery_has_no_depth_limit_and_accepts_duplicate_keys(spark):
    rows = [fetch("s", '{"a": [' * 7 + "1" + "]}" * 7), fetch("s", '{"b": 1, "b": 2}')]
    actual = to_sorted_tuples(
        discover_fields(make_input_df(spark, "conversation_details", rows)),
        "field_path",
    )
    assert actual == [*[(".".join("a" * depth),) for depth in range(1, 8)], ("b",)]
