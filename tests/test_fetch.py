"""Tests for fetching a run from the reporting API."""

from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import length, lit, repeat

from tests.comparing import to_sorted_tuples, values
from tests.fake_api import CREDENTIALS, FakeApi
from tests.inputs import FIRST_RUN, make_input_df, page
from turnwise.plans.ingest.api import ingest_api
from turnwise.plans.ingest.fetch import (
    IncompleteListing,
    LiveApi,
    fetch_run,
    list_items,
)
from turnwise.plans.ingest.responses import (
    summarise_fetch,
    fetch_responses,
    read_request_log,
    execute_fetch_tasks,
)
from turnwise.sources.api import AuthenticationError
from turnwise.sources.requests import Reply, request_document, paginate_listing
from turnwise.sources.schemas import API_TABLES
from turnwise.sources.tables import ParquetSource


def fetch_detail_body(client, attempts=4):
    bodies = client.attempts("conversations/details", {"sessionCode": "s"})
    return request_document(bodies, attempts).body


def conversation(session_code, start, channel="web"):
    return {
        "sessionCode": session_code,
        "conversationStartedAt": f"2024-{start}:00:00Z",
        "flowsTravelled": 2,
        "channel": {"botUuid": "bot", "uuid": channel},
    }


BUSY_HOUR = [conversation(f"busy {i}&", "02-10T09") for i in range(45)]


def test_expired_token_is_refreshed():
    api = FakeApi(token_life=2)
    client = api.client()
    assert all("hi s" in fetch_detail_body(client) for _ in range(5))
    assert api.tokens_issued == 3
    assert CREDENTIALS["password"] not in repr(client)


def test_transient_errors_are_retried_and_permanent_errors_are_passed_through():
    assert "hi s" in fetch_detail_body(
        FakeApi(faults=[503, TimeoutError(), 429]).client()
    )
    assert "fault" in fetch_detail_body(FakeApi(faults=[404]).client())
    assert fetch_detail_body(FakeApi(faults=[ConnectionError()] * 4).client()) is None


def test_pagination_retries_truncated_page_and_continues_after_empty_page():
    empty_page = '{"content": [], "last": false}'
    last_page = '{"content": [1], "last": true}'
    truncated_page = last_page[:-5]
    client = FakeApi(faults=[empty_page, truncated_page, last_page]).client()
    pages = paginate_listing(
        lambda page_no: client.attempts("messages/list", {"page": page_no}), 2
    )
    assert list(pages) == [(0, 1, empty_page), (1, 2, last_page)]


def test_rejected_credentials_or_tokens_raise_authentication_error():
    with pytest.raises(AuthenticationError, match="403"):
        fetch_detail_body(FakeApi().client({}))
    with pytest.raises(AuthenticationError, match="does not accept"):
        fetch_detail_body(FakeApi(token_life=0).client())


def test_fetch_run_is_idempotent_and_output_can_be_ingested(spark, warehouse, tmp_path):
    edge_cases = [
        conversation("down", "01-31T00"),
        conversation(None, "02-29T23"),
        conversation("other channel", "02-10T09", "phone"),
        conversation("too old", "01-30T23"),
        conversation("too new", "03-01T01"),
    ]
    client = FakeApi(BUSY_HOUR + edge_cases, broken={"sessionCode": "down"}).client()
    landing_zone = ParquetSource(spark, str(tmp_path))
    for _ in range(2):
        fetch_run(
            LiveApi(spark, client, landing_zone.data_dir, ["web"], connections=3),
            FIRST_RUN,
        )
        assert [landing_zone.read(table).count() for table in API_TABLES] == [
            47,
            45,
            24 + 2,
        ]

    items_df = landing_zone.read("conversation_list")
    assert len(set(values(items_df, "item_id"))) == 47
    assert set(to_sorted_tuples(items_df, "flows_travelled", "channel.bot_uuid")) == {
        ("2", "bot")
    }
    ingest_api(landing_zone, warehouse)
    greetings = sorted([f"hi {item['sessionCode']}"] for item in BUSY_HOUR)
    assert values(warehouse.read("conversation"), "left_channel") == greetings
    assert values(warehouse.read("missing_details"), "session_code") == ["down"]
    assert warehouse.read("answer").count() == 48


def test_incomplete_listing_does_not_land_until_missing_pages_are_refetched(
    spark, tmp_path
):
    landing_zone = ParquetSource(spark, str(tmp_path))
    responses_dir = f"{tmp_path}/responses"

    def run_fetch(**failing_request):
        client = FakeApi(BUSY_HOUR, broken=failing_request).client()
        fetch_run(
            LiveApi(spark, client, landing_zone.data_dir, connections=2), FIRST_RUN
        )

    for path, expected_counts in [
        ("conversations/list", [0, 0, 0]),
        ("messages/list", [45, 45, 0]),
    ]:
        with pytest.raises(IncompleteListing, match="1 of 24"):
            run_fetch(path=path, startHour="9", page="1")
        assert [
            landing_zone.read(table).count() for table in API_TABLES
        ] == expected_counts
    incomplete_df = read_request_log(spark, responses_dir, "message_pages").dropna(
        subset="stopped_at"
    )
    assert to_sorted_tuples(incomplete_df, "page_no", "attempts", "body") == [
        (0, 1, None),
        (1, 2, None),
    ]

    run_fetch()
    assert [landing_zone.read(table).count() for table in API_TABLES] == [45, 45, 26]
    summary = to_sorted_tuples(
        summarise_fetch(spark, responses_dir), "tasks", "failed_tasks", "attempts"
    )
    assert summary == [(24, 0, 26 + 3), (24, 0, 26 + 3), (45, 0, 45)]


def test_page_too_large_for_unique_item_ids_raises(spark):
    pages_df = make_input_df(
        spark, "conversation_pages", [page(0, {"content": [{}] * 1_001})]
    )
    with pytest.raises(PySparkException, match="would clash"):
        list_items(pages_df).collect()


def test_large_responses_are_sent_to_python_in_small_batches(spark, tmp_path):
    def reply_with_batch_position(rows):
        return [Reply(0, row.Index + 1, row.body) for row in rows]

    def fake_perform(table, tasks_df, attempts):
        recorded_df = tasks_df.coalesce(1).withColumn("body", repeat(lit("x"), 200_000))
        return execute_fetch_tasks(table, recorded_df, reply_with_batch_position)

    pages_df = make_input_df(
        spark, "message_pages", [page(0, None, listing_id) for listing_id in range(100)]
    )
    api = SimpleNamespace(
        tasks=lambda *_: pages_df.select("run_at", "listing_id"), perform=fake_perform
    )
    fetch_responses(api, str(tmp_path), [FIRST_RUN], tables=["message_pages"])
    requests_df = read_request_log(spark, str(tmp_path), "message_pages")
    assert to_sorted_tuples(requests_df.select("listing_id", length("body"))) == [
        (n, 200_000) for n in range(100)
    ]
    assert max(values(requests_df, "attempts")) <= 10
