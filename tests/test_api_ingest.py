"""Tests for incremental ingestion of nightly API runs. All responses are synthetic."""

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql.functions import input_file_name, lit

from tests.comparing import assert_same_rows, to_sorted_tuples, values
from tests.inputs import (
    FIRST_RUN,
    SECOND_RUN,
    THIRD_RUN,
    at,
    fetch,
    make_input_df,
    item,
    make_date,
    page,
    make_source,
)
from turnwise.plans.ingest import api, inferred_tables
from turnwise.plans.ingest.api import INPUTS, SchemaOptions, ingest_api
from turnwise.plans.ingest.backfill import backfill_conversations
from turnwise.plans.ingest.checks import (
    DETAIL_AUDIT_TABLE,
    LISTING_AUDIT_TABLE,
    REJECTS_TABLE,
    quarantine_invalid_records,
)
from turnwise.plans.ingest.inferred_tables import ITEM_TABLE, load_typed_items
from turnwise.plans.ingest.json_archive import archive_runs, read_archive
from turnwise.plans.ingest.replace_log import LOG_TABLE, load_items_with_audit_log
from turnwise.plans.ingest.runs import filter_to_lookback_window
from turnwise.sources.schemas import API_TABLES, TEXT, struct_schema
from turnwise.storage.journal import Journal

CONVERSATION_BODY = {
    "messages": [
        {"type": "USER_INPUT", "content": "hi"},
        {"type": "TEXT", "content": "hello"},
    ]
}


def make_answer_page(day, **extra_fields):
    return {
        "content": [
            {"deliveredAt": f"2024-{day}", "answerNames": ["a"], **extra_fields}
        ],
        "last": True,
    }


def test_ingest_reports_invalid_records_and_is_idempotent(spark, warehouse):
    source = make_source(
        spark,
        conversation_list=[
            *[item(code, "02-10") for code in ("good", "cut", "missing")],
            item("dateless", "02-30"),
        ],
        conversation_details=[
            *[
                fetch(code, CONVERSATION_BODY)
                for code in ("good", "dateless", "unlisted")
            ],
            fetch("cut", '{"messages": ['),
        ],
        message_pages=[page(0, {"status": 503}), page(1, make_answer_page("02-10"))],
    )
    ingest_api(source, warehouse)

    columns = "original_session_code", "left_channel", "right_channel", "date"
    actual = to_sorted_tuples(warehouse.read("conversation"), *columns)
    assert actual == [("good", ["hello"], ["hi"], make_date("02-10"))]
    assert values(warehouse.read("message"), "message.content") == ["hello", "hi"]
    assert values(warehouse.read("answer"), "answer_name") == ["a"]
    assert to_sorted_tuples(warehouse.read(REJECTS_TABLE), "source", "reason") == [
        ("conversation_details", "no_date"),
        ("conversation_details", "unlisted"),
        ("conversation_details", "unreadable"),
        ("conversation_list", "no_date"),
        ("message_pages", "no_content"),
    ]
    assert to_sorted_tuples(
        warehouse.read(DETAIL_AUDIT_TABLE), "session_code", "problem"
    ) == [
        ("cut", "unreadable"),
        ("missing", "missing"),
        ("unlisted", "unlisted"),
    ]
    assert to_sorted_tuples(
        warehouse.read(LISTING_AUDIT_TABLE), "bad_rows", "missing_pages"
    ) == [(1, 1)]

    tables = [*INPUTS, REJECTS_TABLE, DETAIL_AUDIT_TABLE, LISTING_AUDIT_TABLE]
    snapshots = {table: warehouse.read(table).toArrow() for table in tables}
    ingest_api(source, warehouse)
    for table in tables:
        assert_same_rows(warehouse.read(table), snapshots[table])


@pytest.mark.parametrize("portion", [api.RUNS_AT_ONCE, 1])
def test_run_with_valid_rows_overwrites_its_full_date_range(
    spark, warehouse, monkeypatch, portion
):
    monkeypatch.setattr(api, "RUNS_AT_ONCE", portion)
    items = [item("old", f"02-1{day}") for day in range(4)]
    items += [item("new", day, run=SECOND_RUN) for day in ("02-11", "02-13")]
    items.append(item("dateless", None, run=THIRD_RUN))
    ingest_api(make_source(spark, conversation_list=items), warehouse, tables=["tags"])
    actual = to_sorted_tuples(warehouse.read("tags"), "date", "session_code")
    assert actual == [
        (make_date("02-10"), "old"),
        (make_date("02-11"), "new"),
        (make_date("02-13"), "new"),
    ]
    assert values(warehouse.read(REJECTS_TABLE), "run") == ["20240303T090000Z"]


def test_audit_log_records_partitions_cleared_by_early_outlier_date(spark, warehouse):
    outlier = item(
        "stray", None, run=SECOND_RUN, conversation_started_at="0001-01-01T00:00:00Z"
    )
    items = [item("old", "01-10"), item("new", "02-10", run=SECOND_RUN), outlier]
    load_items_with_audit_log(
        make_input_df(spark, "conversation_list", items), warehouse
    )
    cleared_df = warehouse.read(LOG_TABLE).filter("action = 'cleared'")
    assert to_sorted_tuples(cleared_df, "date", "min_date", "rows_removed") == [
        (make_date("01-10"), "0001-01-01", 1)
    ]


def test_out_of_order_run_does_not_overwrite_newer_data(spark, warehouse):
    items = [
        item("old", "02-10"),
        item("old", "02-11"),
        item("new", "02-11", run=SECOND_RUN),
    ]
    source = make_source(spark, conversation_list=items)
    ingest_api(source, warehouse, [SECOND_RUN], ["tags"], Journal(warehouse))
    ingest_api(source, warehouse, None, ["tags"], Journal(warehouse))
    actual = to_sorted_tuples(warehouse.read("tags"), "date", "session_code")
    assert actual == [(make_date("02-10"), "old"), (make_date("02-11"), "new")]


def test_tags_table_preserves_tag_array_and_supports_schema_evolution(spark, warehouse):
    flows = {"flows_travelled_names": ["x", "y", "x"]}
    items = [
        item("s", "02-10", "#a", "#b", **flows),
        item("t", "02-11", run=SECOND_RUN),
    ]
    source = make_source(spark, conversation_list=items)
    ingest_api(source, warehouse, [FIRST_RUN], ["tags"])
    evolved_df = source.read("conversation_list").withColumn("region", lit("east"))
    source.read = lambda _: evolved_df
    ingest_api(source, warehouse, [SECOND_RUN], ["tags"])
    assert to_sorted_tuples(
        warehouse.read("tags"), "tag.name", "tags.name", "region"
    ) == [
        (None, [], "east"),
        *[("#a", ["#a", "#b"], None)] * 3,
        *[("#b", ["#a", "#b"], None)] * 3,
    ]


def test_new_message_field_is_added_to_answer_schema(spark, warehouse):
    evolved_page = make_answer_page("02-11", replyLocale="fr", date="clashes")
    pages = [page(0, make_answer_page("02-10")), page(0, evolved_page, 2, SECOND_RUN)]
    source = make_source(spark, message_pages=pages)
    ingest_api(source, warehouse, [FIRST_RUN], ["answer"])
    assert "reply_locale" not in warehouse.read("answer").columns
    ingest_api(source, warehouse, [SECOND_RUN], ["answer"])
    actual = to_sorted_tuples(
        warehouse.read("answer"), "date", "reply_locale", "api_date"
    )
    assert actual == [
        (make_date("02-10"), None, None),
        (make_date("02-11"), "fr", "clashes"),
    ]


def test_ingests_pages_with_conflicting_or_excess_keys_without_dropping_fields(
    spark, warehouse
):
    overflow_fields = {f"key{number}": str(number) for number in range(1_500)}
    case_variants = {"locale": "fr", "Locale": "FR", "messageId": "m", "MessageId": "M"}
    source = make_source(
        spark,
        conversation_list=[item("s", "02-10")],
        conversation_details=[fetch("s", CONVERSATION_BODY)],
        message_pages=[
            page(0, make_answer_page("02-10", **case_variants)),
            page(
                0, make_answer_page("02-11", locale="en", **overflow_fields), listing=2
            ),
            page(
                0,
                '{"content": [{"deliveredAt": "2024-02-12", "locale": {"a": 1, "a": 1}}]}',
                3,
            ),
        ],
    )
    ingest_api(source, warehouse)
    assert [warehouse.read(table).count() for table in INPUTS] == [1, 2, 1, 3]
    columns = (
        "date",
        "locale",
        "api_locale",
        "message_id",
        "api_message_id",
        "other_fields",
    )
    assert to_sorted_tuples(warehouse.read("answer"), *columns) == [
        (make_date("02-10"), "fr", "FR", "m", "M", None),
        (make_date("02-11"), "en", None, None, None, overflow_fields),
        (make_date("02-12"), '{"a":1}', None, None, None, None),
    ]
    assert to_sorted_tuples(
        warehouse.read("unusual_pages"), "listing_id", "fields"
    ) == [(2, 1_500)]


def test_typed_answers_preserve_and_widen_field_types(spark, warehouse):
    first_body = make_answer_page(
        "02-10", score=1, read=True, code="7", device={"kind": "tv"}, later=None
    )
    second_body = make_answer_page("02-11", score=0.5, device={"version": 2}, later=[1])
    source = make_source(
        spark, message_pages=[page(0, first_body), page(0, second_body, 2, SECOND_RUN)]
    )
    ingest_api(
        source, warehouse, tables=["answer"], options=SchemaOptions(typed_answers=True)
    )
    assert to_sorted_tuples(
        warehouse.read("answer"), "date", "score", "read", "code", "device", "later"
    ) == [
        (make_date("02-10"), 1.0, True, "7", ("tv", None), None),
        (make_date("02-11"), 0.5, None, None, (None, 2), [1]),
    ]


def test_load_typed_items_handles_type_change_and_reload(spark, warehouse):
    def make_listing(day, **fields):
        return {"content": [{"conversationStartedAt": f"2024-{day}", **fields}]}

    rows = [page(0, make_listing("02-10", wait=5, Wait=[])), page(1, "<html>")]
    rows.append(page(0, make_listing("02-11", wait="long"), 2, SECOND_RUN))
    for runs in (None, [SECOND_RUN]):
        load_typed_items(
            make_input_df(spark, "conversation_pages", rows), warehouse, runs
        )
        assert values(warehouse.read(ITEM_TABLE), "wait") == ["5", "long"]
    assert values(warehouse.read(REJECTS_TABLE), "raw_text") == ["<html>"]


def test_load_typed_items_reads_separate_files_per_run(spark, warehouse, monkeypatch):
    files_per_run = []
    original_infer_types = inferred_tables.infer_types

    def record_input_files(df, *variants):
        files_per_run.append(
            {name for (name,) in df.select(input_file_name()).collect()}
        )
        return original_infer_types(df, *variants)

    monkeypatch.setattr(inferred_tables, "infer_types", record_input_files)
    rows = [
        page(0, {"content": [{"conversationStartedAt": f"2024-{day}"}, None]}, run=run)
        for day, run in [("02-10", FIRST_RUN), ("02-11", SECOND_RUN)]
    ]
    rows += [page(1, {"content": []}), page(2, "{}"), page(3, None)]
    load_typed_items(
        make_input_df(spark, "conversation_pages", rows).coalesce(1), warehouse
    )
    first_files, second_files = files_per_run
    assert first_files and second_files and first_files.isdisjoint(second_files)
    assert values(warehouse.read(ITEM_TABLE), "date") == [
        make_date("02-10"),
        make_date("02-11"),
    ]
    assert values(warehouse.read(REJECTS_TABLE), "reason") == [
        "no_content",
        "unreadable",
    ]


def test_conversation_schema_can_be_inferred_from_first_run_with_valid_documents(
    spark, warehouse
):
    initial_body = {
        "userID": 1,
        "userId": "a",
        "never": None,
        "messages": [{"score": 0.5}],
    }
    evolved_body = {**CONVERSATION_BODY, "userID": 2, "never": 3, "new": True}
    source = make_source(
        spark,
        conversation_list=[
            item("s", "02-10", run=SECOND_RUN),
            item("s", "02-11", run=THIRD_RUN),
        ],
        conversation_details=[
            fetch("s", CONVERSATION_BODY),
            fetch("s", initial_body, SECOND_RUN),
            fetch("s", evolved_body, THIRD_RUN),
        ],
    )
    for run in (FIRST_RUN, SECOND_RUN, THIRD_RUN):
        ingest_api(
            source, warehouse, [run], ["conversation"], options=SchemaOptions(True)
        )
    stored_df = warehouse.read("conversation")
    assert "new" not in stored_df.columns
    assert to_sorted_tuples(
        stored_df, "api_user_id", "user_id", "never", "messages.score", "left_channel"
    ) == [
        (1, "a", None, [0.5], []),
        (2, None, "3", [None, None], ["hello"]),
    ]


def test_later_runs_populate_backfilled_fields_regardless_of_naming_style(
    spark, warehouse
):
    body = {"user_id": "u", "botUUID": "b"}
    source = make_source(
        spark,
        conversation_list=[item("s", "02-10"), item("s", "02-11", run=SECOND_RUN)],
        conversation_details=[fetch("s", body), fetch("s", body, SECOND_RUN)],
    )
    ingest_api(source, warehouse, [FIRST_RUN], ["conversation"])
    backfill_conversations(warehouse, struct_schema(user_id=TEXT, botUUID=TEXT))
    ingest_api(source, warehouse, [SECOND_RUN], ["conversation"])
    assert (
        to_sorted_tuples(warehouse.read("conversation"), "user_id", "api_bot_uuid")
        == [("u", "b")] * 2
    )


def test_new_detail_field_is_not_extracted_until_backfilled(spark, warehouse):
    scored_body = {
        "language": "fr",
        "messages": [{"confidence": 0.5}, None, {"confidence": 1}, {}],
    }
    source = make_source(
        spark,
        conversation_list=[item("s", "02-10"), item("t", "02-11", run=SECOND_RUN)],
        conversation_details=[
            fetch("s", scored_body),
            fetch("t", scored_body, SECOND_RUN),
        ],
    )
    ingest_api(source, warehouse, [FIRST_RUN], ["conversation"])
    snapshot = warehouse.read("conversation").toArrow()
    assert "language" not in snapshot.column_names

    backfill_conversations(warehouse)
    backfill_conversations(warehouse)
    assert_same_rows(
        warehouse.read("conversation").select(snapshot.column_names), snapshot
    )

    ingest_api(source, warehouse, [SECOND_RUN], ["conversation"])
    actual = to_sorted_tuples(
        warehouse.read("conversation"), "language", "scored_messages", "min_confidence"
    )
    assert actual == [("fr", 2, 0.5)] * 2


def test_revalidating_run_replaces_only_its_own_rejects(spark, warehouse):
    def quarantine_and_read_rejects(*details):
        source = make_source(spark, conversation_details=list(details))
        quarantine_invalid_records(*map(source.read, API_TABLES), warehouse)
        return values(warehouse.read(REJECTS_TABLE), "raw_text")

    assert quarantine_and_read_rejects(
        fetch("s", "first"), fetch("s", "second", SECOND_RUN)
    ) == ["first", "second"]
    assert quarantine_and_read_rejects(fetch("s", CONVERSATION_BODY, SECOND_RUN)) == [
        "first"
    ]


def test_lookback_window_respects_days_and_timezone(spark):
    rows = [item("s", f"03-0{day}", run=at("03-10 03:00")) for day in range(6, 10)]
    items_df = make_input_df(spark, "conversation_list", rows)
    assert values(filter_to_lookback_window(items_df, days=2), "date") == [
        make_date("03-07"),
        make_date("03-08"),
    ]
    utc_rows = to_sorted_tuples(
        filter_to_lookback_window(items_df, 1, "UTC"),
        "date",
        "window_start",
        "window_end",
    )
    assert utc_rows == [
        (make_date("03-09"), "2024-03-09T00:00:00.000Z", "2024-03-10T00:00:00.000Z")
    ]


def test_archive_is_partitioned_by_run_and_rejects_overwrite(spark, tmp_path):
    rows = [item("s", "02-10", "#a"), item("t", "02-10", run=SECOND_RUN)]
    items_df = make_input_df(spark, "conversation_list", rows)
    archive_dir = tmp_path / "archive"
    archive_runs(items_df, str(archive_dir))
    partitions = sorted(path.name for path in archive_dir.glob("run=*"))
    assert partitions == ["run=20240301T090000Z", "run=20240302T090000Z"]
    assert values(read_archive(spark, str(archive_dir)), "tags.name") == [[], ["#a"]]
    with pytest.raises(AnalysisException, match="already exists"):
        archive_runs(items_df, str(archive_dir))


def test_api_tables_are_not_sorted_after_flattening(spark, warehouse, sorted_writes):
    source = make_source(
        spark,
        conversation_list=[item("s", "02-10", "#one", "#two")],
        conversation_details=[fetch("s", CONVERSATION_BODY)],
        message_pages=[
            page(0, {"content": [{"deliveredAt": "2024-02-10"}], "last": True})
        ],
    )
    ingest_api(source, warehouse)
    assert [table for table in INPUTS if sorted_writes[table]] == []
