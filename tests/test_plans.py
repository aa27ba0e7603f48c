"""Tests for physical plan properties that affect performance on large tables."""

import random
import re

import pytest
from pyspark.sql import DataFrameWriter

from tests.comparing import values
from tests.inputs import (
    FIRST_RUN,
    SECOND_RUN,
    fetch,
    item,
    page,
    make_source,
    write_tables,
)
from turnwise.plans.billing.activity import read_billing_inputs
from turnwise.plans.billing.report import build_billing_report
from turnwise.plans.call_flow.outcomes import review_sample_by_outcome, session_outcomes
from turnwise.plans.call_flow.report import call_flow_daily_report
from turnwise.plans.dialogue.answers import (
    answer_loops,
    intent_response_matrix,
    top_answers_daily,
)
from turnwise.plans.dialogue.not_understood import not_expected_rate_daily
from turnwise.plans.ingest.answers import parse_pages_with_undeclared_fields
from turnwise.plans.ingest.api import ingest_api, load_into_scratch
from turnwise.plans.ingest.checks import REJECTS_TABLE
from turnwise.plans.ingest.conversations import parse_fetches
from turnwise.plans.ingest.field_discovery import detail_schema_inference
from turnwise.plans.routes.flows import top_flow_paths
from turnwise.session import overriding
from turnwise.sources.tables import read_table
from turnwise.storage.journal import Journal

NO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


@pytest.fixture
def plan(capsys):
    def get_plan(df):
        capsys.readouterr()
        df.explain("formatted")
        return capsys.readouterr().out

    return get_plan


@pytest.fixture
def written(plan, monkeypatch):
    """Capture the physical plan of every DataFrame written during a test."""
    plans = []

    def with_plan_capture(write):
        def wrapper(writer, *args, **kwargs):
            plans.append(plan(writer._df))
            write(writer, *args, **kwargs)

        return wrapper

    for name in ("parquet", "insertInto"):
        monkeypatch.setattr(
            DataFrameWriter, name, with_plan_capture(getattr(DataFrameWriter, name))
        )
    return plans


def count_json_parses(plan: str, field: str) -> int:
    return len(re.findall(rf"from_json\(StructField\(values_\S*{field}", plan))


def steps(plan: str, operator: str) -> int:
    return len(re.findall(rf"^\(\d+\) \w*{operator}", plan, re.MULTILINE))


def total_shuffle_bytes(spark) -> int:
    """Return the total shuffle bytes written by the Spark session so far."""
    sc = spark.sparkContext._jsc.sc()
    sc.listenerBus().waitUntilEmpty()
    return sc.statusStore().executorList(True).head().totalShuffleWrite()


def peak_cached_bytes(source, warehouse, table: str) -> int:
    """Return the peak number of bytes cached on the executors while ingesting a table."""
    sc = warehouse.spark.sparkContext._jsc.sc()
    sizes = []
    baseline_rdd_id = sc.newRddId()

    def record_cache_size(_):
        sc.listenerBus().waitUntilEmpty()
        new_rdds = [rdd for rdd in sc.getRDDStorageInfo() if rdd.id() > baseline_rdd_id]
        sizes.append(sum(rdd.memSize() + rdd.diskSize() for rdd in new_rdds))
        return False

    ingest_api(
        source,
        warehouse,
        tables=[table],
        journal=Journal(should_stop=record_cache_size),
    )
    return max(sizes)


def test_billing_scans_each_table_once_without_text_columns_or_joins(
    spark, odd_dir, plan
):
    billing_plan = plan(build_billing_report(*read_billing_inputs(spark, odd_dir)))
    assert [steps(billing_plan, name) for name in ("Scan", "Join", "Python")] == [
        2,
        0,
        0,
    ]
    assert (
        "ReadSchema: struct<session_code:string,create_date:timestamp,user_sent:int>"
        in billing_plan
    )


def test_call_flow_prunes_partitions_and_columns_and_has_no_joins(
    spark, odd_dir, written
):
    call_flow_daily_report(spark, odd_dir)
    report_plan = written[-1]
    assert [steps(report_plan, name) for name in ("Scan parquet", "Join")] == [1, 0]
    assert re.search(r"PartitionFilters: .*>= 2024-02-06", report_plan)
    assert (
        "struct<duration_in_seconds:bigint,session_code:string,tag_name:string>"
        in report_plan
    )


def test_latest_item_uses_partial_aggregation_and_one_shuffle(spark, odd_dir, plan):
    outcomes_plan = plan(session_outcomes(spark, odd_dir))
    assert steps(outcomes_plan, "Exchange") == 1
    assert "partial_max_by" in outcomes_plan
    assert (
        "tags:array<struct<name:string>>,channel:struct<name:string>" in outcomes_plan
    )


@pytest.mark.parametrize("job", [review_sample_by_outcome, top_flow_paths])
def test_top_n_applies_partial_window_limit_before_shuffle(spark, odd_dir, plan, job):
    assert re.search(r"row_number\(\), \d+, Partial", plan(job(spark, odd_dir)))


@pytest.mark.parametrize(
    "job", [answer_loops, intent_response_matrix, not_expected_rate_daily]
)
def test_document_messages_are_parsed_once(spark, odd_dir, plan, job):
    assert count_json_parses(plan(job(spark, odd_dir)), "messages") == 1


def test_ingest_parses_each_page_once(spark, odd_dir, plan):
    pages_df = read_table(spark, odd_dir, "message_pages")
    assert (
        count_json_parses(plan(parse_pages_with_undeclared_fields(pages_df)), "content")
        == 1
    )


def test_top_answers_parses_once_without_join_or_expand(spark, odd_dir, plan, written):
    all_plans = plan(top_answers_daily(spark, odd_dir)) + "".join(written)
    assert count_json_parses(all_plans, "content") == 1
    assert [steps(all_plans, name) for name in ("Broadcast", "Join", "Expand")] == [
        0,
        0,
        0,
    ]


def test_schema_inference_uses_no_python_udfs(spark, odd_dir, plan, written):
    assert (
        steps(
            plan(detail_schema_inference(spark, odd_dir)) + "".join(written), "Python"
        )
        == 0
    )


def test_body_is_shuffled_once_for_date_lookup_and_once_for_both_tables(
    spark, tmp_path
):
    # Synthetic messages use random digits so that shuffle compression cannot shrink them.
    rng, items, details = random.Random(0), [], []
    for i in range(40):
        run, day = (FIRST_RUN, "02-10") if i % 2 else (SECOND_RUN, "02-11")
        body = {"messages": [{"type": "TEXT", "content": rng.randbytes(25_000).hex()}]}
        items.append(item(f"s{i}", day, run=run))
        details.append(fetch(f"s{i}", body, run))
    data_dir = write_tables(
        tmp_path, conversation_list=items, conversation_details=details
    )
    bytes_before = total_shuffle_bytes(spark)
    with overriding(spark, NO_BROADCAST_CONF):
        warehouse = load_into_scratch(spark, data_dir, "conversation", "message")
    shuffle_ratio = (total_shuffle_bytes(spark) - bytes_before) / sum(
        len(row["body"]) for row in details
    )
    assert 0.5 < shuffle_ratio < 2.5
    assert [warehouse.read(table).count() for table in ("conversation", "message")] == [
        40,
        40,
    ]


def test_body_date_lookup_avoids_sort_merge_join(spark, odd_dir, plan):
    details_df = read_table(spark, odd_dir, "conversation_details")
    with overriding(spark, NO_BROADCAST_CONF):
        fetches_plan = plan(
            parse_fetches(details_df, read_table(spark, odd_dir, "conversation_list"))
        )
    assert [steps(fetches_plan, name) for name in ("Join", "SortMergeJoin")] == [1, 0]
    assert count_json_parses(fetches_plan, "messages") == 1


def test_cached_details_are_smaller_than_raw_json(spark, warehouse):
    # The messages are synthetic.
    body = {
        "messages": [
            {"type": "TEXT", "content": f"Try step {step}"} for step in range(200)
        ]
    }
    items = [item(f"s{i}", "02-10") for i in range(50)]
    details = [fetch(row["session_code"], body) for row in items]
    source = make_source(spark, conversation_list=items, conversation_details=details)
    cached_bytes = peak_cached_bytes(source, warehouse, "message")
    assert 0 < cached_bytes < 0.5 * sum(len(row["body"]) for row in details)
    assert warehouse.read("message").count() == 50 * 200


def test_raw_text_is_cached_only_for_malformed_pages(spark, warehouse):
    # Synthetic pages: one is truncated and the rest have incompressible IDs.
    rng = random.Random(0)
    pages = [page(0, '{"content": [')]
    for page_number in range(10):
        message = {
            "messageId": rng.randbytes(50_000).hex(),
            "deliveredAt": "2024-02-10",
        }
        pages.append(page(page_number, {"content": [message]}))
    cached_bytes = peak_cached_bytes(
        make_source(spark, message_pages=pages), warehouse, "answer"
    )
    assert 0.4 < cached_bytes / sum(len(row["body"]) for row in pages) < 1.5
    assert warehouse.read("answer").count() == 10
    assert values(warehouse.read(REJECTS_TABLE), "raw_text") == ['{"content": [']
