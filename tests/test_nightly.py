"""Tests that a restarted nightly run reruns the right steps and matches an uninterrupted run."""

from collections import Counter

import pytest

from tests.comparing import assert_same_rows
from tests.inputs import write_tables
from tests.odd_rows import RUN_TIMESTAMPS, generate_edge_case_tables
from turnwise.plans.ingest import api
from turnwise.plans.ingest.api import INPUTS
from turnwise.plans.nightly import run_nightly
from turnwise.sources.schemas import DATABASE_TABLES
from turnwise.sources.tables import ParquetSource
from turnwise.storage.journal import Journal, Step, JobStopped
from turnwise.storage.warehouse import Warehouse

REPORT_TABLES = ["report_billing", "report_call_flow"]
DATA_QUALITY_TABLES = ["rejected_records", "missing_details", "incomplete_listings"]


@pytest.fixture(scope="module")
def source(spark, tmp_path_factory):
    """Return a source of edge-case tables limited to two API runs."""
    tables = {
        name: [row for row in rows if row.get("run_at") not in RUN_TIMESTAMPS[2:]]
        for name, rows in generate_edge_case_tables(seed=2).items()
    }
    return ParquetSource(
        spark, write_tables(tmp_path_factory.mktemp("nightly"), **tables)
    )


@pytest.fixture(scope="module")
def undisturbed(spark, source):
    warehouse = Warehouse.scratch(spark)
    run_nightly(source, source, warehouse, "monday")
    return warehouse


def test_restart_after_stops_and_crashes_matches_clean_run(
    source, undisturbed, warehouse, monkeypatch
):
    def should_stop(step):
        return step.target.startswith(("genai_requests_usage", "message", "checks"))

    drop_counts = Counter()
    original_drop = Warehouse.drop_partitions

    def fail_drop_on_last_run(self, table, partitions):
        drop_counts[table] += 1
        if table in ("tags", "answer") and drop_counts[table] == 2:
            raise ConnectionError(
                "the new dates are written, the old ones not yet cleared"
            )
        original_drop(self, table, partitions)

    with monkeypatch.context() as patch, pytest.raises(JobStopped):
        patch.setattr(Warehouse, "drop_partitions", fail_drop_on_last_run)
        run_nightly(source, source, warehouse, "monday", should_stop)
    assert not any(map(warehouse.exists, REPORT_TABLES))

    rerun_steps = []
    run_nightly(source, source, warehouse, "monday", rerun_steps.append)
    rerun_counts = Counter(step.target.partition("_of_")[0] for step in rerun_steps)
    repeated_targets = ["message", "checks"] * 2
    assert rerun_counts == Counter(
        ["genai_requests_usage", "tags", "answer", *repeated_targets, *REPORT_TABLES]
    )
    for table in [*DATABASE_TABLES, *INPUTS, *REPORT_TABLES, *DATA_QUALITY_TABLES]:
        assert_same_rows(warehouse.read(table), undisturbed.read(table))


def test_completed_nightly_is_noop_and_next_skips_loaded_api_runs(source, undisturbed):
    steps = []
    run_nightly(source, source, undisturbed, "monday", steps.append)
    assert steps == []
    run_nightly(source, source, undisturbed, "tuesday", steps.append)
    assert set(steps) == {
        Step("tuesday", table) for table in [*DATABASE_TABLES, *REPORT_TABLES]
    }


def test_step_reruns_when_its_dependency_is_newer(warehouse):
    load = Step("night 1/2: it's", "tags")
    report = Step("night 1/2: it's", "report")
    executed = []
    Journal(warehouse).perform(report, lambda: executed.append("early"), after=[load])
    Journal(warehouse).perform(load, lambda: executed.append("load"))
    for _ in range(2):
        Journal(warehouse).perform(
            report, lambda: executed.append("report"), after=[load]
        )
    assert executed == ["early", "load", "report"]


def test_restart_writes_flattened_tags_without_sorting(
    source, warehouse, sorted_writes
):
    with pytest.raises(JobStopped):
        run_nightly(
            source, source, warehouse, "monday", lambda step: step.target == "tags"
        )
    run_nightly(source, source, warehouse, "monday")
    assert not sorted_writes["tags"]


def test_restart_parses_only_inputs_of_pending_steps(
    source, undisturbed, warehouse, monkeypatch
):
    parsed_counts, original_cached = {}, api.cached

    def count_and_cache(df):
        parsed_counts["details" if "fetch_id" in df.columns else "pages"] = df.count()
        return original_cached(df)

    with pytest.raises(JobStopped):
        run_nightly(
            source, source, warehouse, "monday", lambda step: step.target == "answer"
        )
    monkeypatch.setattr(api, "cached", count_and_cache)
    run_nightly(source, source, warehouse, "monday")
    assert parsed_counts == {
        "details": 0,
        "pages": source.read("message_pages").count(),
    }
    for table in [*INPUTS, *DATA_QUALITY_TABLES]:
        assert_same_rows(warehouse.read(table), undisturbed.read(table))
