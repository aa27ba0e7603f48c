"""Tests that micro-batch boundaries, arrival order and crashes do not affect final stream output."""

import random
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path
from unittest.mock import Mock
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tests.comparing import assert_same_rows, run_sql, to_sorted_tuples, values
from tests.inputs import make_arrow_table, at, interaction, model_call, write_tables
from tests.odd_rows import generate_edge_case_tables
from turnwise.jobs import STREAMS
from turnwise.specs import spec_sql
from turnwise.storage.warehouse import Warehouse
from turnwise.streaming import tags
from turnwise.streaming.budgets import get_budget_alerts, live_budgets_table
from turnwise.streaming.ingest import live_conversations_table
from turnwise.streaming.replay import NUM_REPLAY_BATCHES, replay
from turnwise.streaming.runner import StreamTarget
from turnwise.streaming.tags import SEEN_MESSAGES_TABLE, get_live_tag_counts_table
from turnwise.streaming.visits import get_live_visits_table

# Maps each stream to the SQL spec for its final output and a function that reads that output.
RESULTS = {
    "interactions": ("stream_interaction_clean", lambda w: w.read("live_interaction")),
    "details": ("stream_detail_ingest", lambda w: live_conversations_table(w).read()),
    "answers": ("stream_message_dedup", lambda w: w.read("live_answer")),
    "billing": ("stream_billing_daily", lambda w: w.read("live_billing")),
    "call-flow": ("stream_call_flow_daily", lambda w: w.read("live_call_flow")),
    "visits": ("stream_idle_gap_visits", lambda w: get_live_visits_table(w).read()),
    "budgets": (
        "stream_token_budget_alerts",
        lambda w: get_budget_alerts(live_budgets_table(w).read()),
    ),
    "tag-counts": (
        "stream_tag_sliding_counts",
        lambda w: get_live_tag_counts_table(w).read(),
    ),
    "tag-context": (
        "stream_tag_interaction_join",
        lambda w: w.read("live_tag_context"),
    ),
}


def write_input_file(data_dir: Path, table: str, rows: list[dict]) -> None:
    table_dir = data_dir / f"{table}.parquet"
    table_dir.mkdir(exist_ok=True)
    pq.write_table(
        make_arrow_table(table, rows),
        table_dir / f"{len(list(table_dir.iterdir()))}.parquet",
    )


def run_stream_to_completion(name: str, data_dir: Path, warehouse: Warehouse) -> None:
    target = StreamTarget(warehouse, str(data_dir / "checkpoint"))
    STREAMS[name].start(str(data_dir), target, files_per_batch=1).awaitTermination()


def delete_last_commit(data_dir: Path) -> None:
    """Delete the last checkpoint commit to simulate a crash just after a batch was written."""
    commits_dir = data_dir / "checkpoint" / "commits"
    last_batch_id = max(int(path.name) for path in commits_dir.glob("[0-9]*"))
    for path in [
        commits_dir / str(last_batch_id),
        *commits_dir.glob(f".{last_batch_id}.crc"),
    ]:
        path.unlink()


@pytest.fixture(scope="module")
def crashed_and_resumed(request, spark, tmp_path_factory):
    """Crash and resume the selected streams concurrently on shuffled rows; return warehouse futures."""

    def run_with_crash(name, data_dir):
        warehouse = Warehouse.scratch(spark)
        tables = generate_edge_case_tables(seed=1)
        write_input_file(data_dir, "tag_catalog", tables["tag_catalog"])
        for rows in tables.values():
            random.Random(0).shuffle(rows)
        for parts in ([0, 1], [2]):
            for table in STREAMS[name].tables:
                for part in parts:
                    write_input_file(data_dir, table, tables[table][part::3])
            run_stream_to_completion(name, data_dir, warehouse)
            delete_last_commit(data_dir)
        return warehouse

    tests = [
        test
        for test in request.session.items
        if "crashed_and_resumed" in test.fixturenames
    ]
    names = [test.callspec.params["name"] for test in tests]
    with ThreadPoolExecutor(5) as pool:
        return {
            name: pool.submit(run_with_crash, name, tmp_path_factory.mktemp(name))
            for name in names
        }


@pytest.mark.parametrize("name", STREAMS)
def test_stream_matches_spec_with_out_of_order_rows_and_replayed_batch(
    crashed_and_resumed, odd_dir, name
):
    spec, read_output = RESULTS[name]
    expected = run_sql(spec_sql(spec), odd_dir)
    actual_df = read_output(crashed_and_resumed[name].result())
    assert_same_rows(actual_df.select(expected.column_names), expected)


def test_recovers_from_crash_between_merge_and_report(warehouse, tmp_path, monkeypatch):
    write_input_file(tmp_path, "user_interaction", [interaction("s", "03-01 10:00")])
    write_input_file(tmp_path, "genai_requests_usage", [model_call("s", 7)])
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(Warehouse, "replace_table", Mock(side_effect=ConnectionError))
        run_stream_to_completion("billing", tmp_path, warehouse)
    run_stream_to_completion("billing", tmp_path, warehouse)
    assert to_sorted_tuples(
        warehouse.read("live_billing"), "token_usage", "text_request"
    ) == [(7.0, 1)]


def test_late_row_merges_two_visits(warehouse, tmp_path):
    def ingest_and_get_visit_sizes(*times):
        write_input_file(
            tmp_path, "user_interaction", [interaction("s", time) for time in times]
        )
        run_stream_to_completion("visits", tmp_path, warehouse)
        visits_df = get_live_visits_table(warehouse).read()
        return [
            size
            for _, size in to_sorted_tuples(visits_df, "visit_start", "interactions")
        ]

    assert ingest_and_get_visit_sizes("03-01 10:00", "03-01 11:00", "03-30 10:00") == [
        1,
        1,
        1,
    ]
    assert ingest_and_get_visit_sizes("03-01 10:30") == [3, 1]


def test_late_model_call_moves_budget_alert_earlier(warehouse, tmp_path):
    def ingest_and_get_alert(*calls):
        write_input_file(
            tmp_path, "genai_requests_usage", [model_call("s", *call) for call in calls]
        )
        run_stream_to_completion("budgets", tmp_path, warehouse)
        (row,) = live_budgets_table(warehouse).read().toArrow().to_pylist()
        return (
            row["crossed_at"],
            row["tokens_at_crossing"],
            row["day_tokens"],
            len(row["calls"]),
        )

    small_calls = [(1, "03-01 13:00")] * 5000
    first_alert = ingest_and_get_alert(
        (1500, "03-01 10:00"), (600, "03-01 12:00"), *small_calls
    )
    assert first_alert == (at("03-01 12:00"), 2100, 7100, 2)
    assert ingest_and_get_alert((500, "03-01 09:00")) == (
        at("03-01 10:00"),
        2000,
        7600,
        2,
    )


def test_tag_join_matches_across_midnight_and_prunes_date_partitions(
    warehouse, tmp_path
):
    def make_tag_use(row_id, time):
        return {"tag_use_id": row_id, "interaction_id": row_id, "create_date": at(time)}

    times = ["01-10 10:00", "03-01 23:59:30", "03-21 00:00:10"]
    interactions = [
        interaction("s", time, interaction_id=i) for i, time in enumerate(times)
    ]
    write_input_file(tmp_path, "tag_catalog", [])
    write_input_file(tmp_path, "user_interaction", interactions[:2])
    write_input_file(tmp_path, "tag_use", [make_tag_use(2, "03-20 23:59:10")])
    run_stream_to_completion("tag-context", tmp_path, warehouse)
    (pruned_file,) = (
        f for f in warehouse.read(SEEN_MESSAGES_TABLE).inputFiles() if "2024-01-10" in f
    )
    Path(urlparse(pruned_file).path).write_text(
        "damaged for the test, so that reading it would fail"
    )

    write_input_file(tmp_path, "user_interaction", interactions[2:])
    write_input_file(tmp_path, "tag_use", [make_tag_use(1, "03-02 00:00:30")])
    run_stream_to_completion("tag-context", tmp_path, warehouse)
    assert values(warehouse.read("live_tag_context"), "offset_seconds") == [-60, 60]


def test_tag_join_includes_old_messages_only_for_new_tag_uses(
    warehouse, tmp_path, monkeypatch
):
    def ingest_batch(interaction_ids, tag_use_ids):
        interactions = [
            interaction("s", "03-01 10:00", interaction_id=i) for i in interaction_ids
        ]
        tag_uses = [{"tag_use_id": i, "interaction_id": i} for i in tag_use_ids]
        write_input_file(tmp_path, "user_interaction", interactions)
        write_input_file(
            tmp_path,
            "tag_use",
            [{**use, "create_date": at("03-01 10:00")} for use in tag_uses],
        )
        run_stream_to_completion("tag-context", tmp_path, warehouse)

    joined_ids, original_pairs = [], tags._pairs

    def record_joined_ids(uses_df, messages_df, **kwargs):
        joined_ids.extend(values(messages_df, "interaction_id"))
        return original_pairs(uses_df, messages_df, **kwargs)

    write_input_file(tmp_path, "tag_catalog", [])
    ingest_batch(range(50), [1, 50])
    monkeypatch.setattr(tags, "_pairs", record_joined_ids)
    ingest_batch([50, 51], [7, 51])
    assert sorted(joined_ids) == [7, 50, 51]
    assert values(warehouse.read("live_tag_context"), "tag_use_id") == [1, 7, 50, 51]


def test_replay_splits_multi_file_table_across_all_stream_runs(spark, tmp_path):
    rows = generate_edge_case_tables(seed=3)["user_interaction"]
    batch_sizes_by_run = []
    for part in range(7):
        write_input_file(tmp_path, "user_interaction", rows[part::7])

    def start_query(stream_df, target):
        batch_sizes_by_run.append(batch_sizes := [])
        return target.for_each_batch(
            stream_df, lambda df, _: batch_sizes.append(df.count())
        )

    replay(spark, str(tmp_path), ["user_interaction"], start_query)
    run_totals = list(map(sum, batch_sizes_by_run))
    assert (
        len(run_totals) == NUM_REPLAY_BATCHES
        and min(run_totals) > 100
        and sum(run_totals) == len(rows)
    )
