"""Tests for upserts: write amplification, idempotency and failure recovery."""

from functools import partial
from unittest.mock import Mock

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit

from tests.comparing import assert_matches_spec, to_sorted_tuples
from tests.inputs import make_input_df, interaction
from turnwise.operators.latest import latest_per_key
from turnwise.plans.ingest.runs import list_landed_runs, filter_by_runs
from turnwise.plans.ingest.session_tables import (
    listed_sessions_table,
    merge_interactions,
    merge_list_items,
    session_summaries_table,
)
from turnwise.sources.tables import read_table
from turnwise.storage import merge_table
from turnwise.storage.merge_table import MergeTable
from turnwise.storage.warehouse import Warehouse


def add_up(rows, keys):
    return rows.groupBy(*keys).agg(F.sum("n").alias("n"))


@pytest.fixture
def counts(warehouse):
    return MergeTable(warehouse, "counts", ["key"], add_up)


@pytest.fixture
def ones(spark):
    def make_unit_counts(*keys):
        key_col = explode(lit(list(keys)).cast("array<string>")).alias("key")
        return spark.range(1, 2).select(key_col, col("id").alias("n"))

    return make_unit_counts


def test_keys_are_upserted_once_per_position(counts, ones):
    counts.merge(ones(), 0)
    assert to_sorted_tuples(counts.read()) == []
    counts.merge(ones("a", "a", None), 1)
    counts.merge(ones("a", "b", None), 2)
    counts.merge(ones("a", "b", None), 2)
    assert to_sorted_tuples(counts.read()) == [(None, 2), ("a", 3), ("b", 1)]
    assert counts.position() == 2
    with pytest.raises(ValueError, match="new checkpoint"):
        counts.merge(ones("a"), 0)


def test_single_key_merges_do_not_rewrite_initial_load(
    spark, counts, ones, warehouse, monkeypatch
):
    def count_rows_by_file():
        return dict(
            warehouse.read("counts").groupBy("_metadata.file_path").count().collect()
        )

    monkeypatch.setattr(merge_table, "LAYERS_PER_FOLD", 3)
    counts.merge(
        spark.range(90 * 100).selectExpr("concat(id % 90, '/', id) AS key", "1L AS n")
    )
    for day in (0, 89, 45, 0):
        files_before = count_rows_by_file()
        counts.merge(ones(f"{day}/{day}"))
        assert (
            sum(
                row_count
                for file, row_count in count_rows_by_file().items()
                if file not in files_before
            )
            <= 6
        )
    assert counts.read().count() == 9_000
    assert to_sorted_tuples(counts.read().filter("n > 1")) == [
        ("0/0", 3),
        ("45/45", 2),
        ("89/89", 2),
    ]


def test_merge_supports_added_and_missing_columns(spark, warehouse):
    table = MergeTable(
        warehouse, "newest", ["key"], partial(latest_per_key, order=["at"])
    )
    table.merge(spark.sql("SELECT explode(array('a', 'b')) AS key, 1 AS at"))
    table.merge(spark.sql("SELECT 'b' AS key, 2 AS at, 'x' AS added"))
    table.merge(spark.sql("SELECT 'c' AS key, 3 AS at"))
    assert to_sorted_tuples(table.read()) == [
        ("a", 1, None),
        ("b", 2, "x"),
        ("c", 3, None),
    ]


def test_layers_are_compacted_and_subtotals_stay_consistent(
    counts, ones, warehouse, monkeypatch
):
    monkeypatch.setattr(merge_table, "LAYERS_PER_FOLD", 2)
    monkeypatch.setattr(merge_table, "MAX_BROADCAST_KEYS", 0)
    layer_counts = []
    for i in range(1, 6):
        counts.merge(ones(f"key{i}", "probe"))
        layer_counts.append(len(warehouse.partitions("counts")))
        subtotals = counts.subtotals("subtotal", add_up).collect()
        assert sum(-row.n if row.replaced else row.n for row in subtotals) == 2 * i
    assert layer_counts == [1, 1, 1, 2, 1]
    assert to_sorted_tuples(counts.read()) == [
        *[(f"key{n}", 1) for n in range(1, 6)],
        ("probe", 5),
    ]


def test_failed_merge_leaves_no_partial_results(counts, ones, monkeypatch):
    counts.merge(ones("a", "b"), 1)
    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(Warehouse, "set_properties", Mock(side_effect=ConnectionError))
        counts.merge(ones("a", "never"), 2)
    assert to_sorted_tuples(counts.read()) == [("a", 1), ("b", 1)]
    counts.merge(ones("c"), 2)
    assert to_sorted_tuples(counts.read()) == [("a", 1), ("b", 1), ("c", 1)]


def test_merges_only_interactions_above_id_high_water_mark(spark, warehouse):
    interactions = [
        interaction("s", "03-02 10:00"),
        interaction("s", "03-01 10:00", user_sent=0),
    ]
    for batch in (interactions[:1], interactions, interactions):
        merge_interactions(make_input_df(spark, "user_interaction", batch), warehouse)
    (summary,) = session_summaries_table(warehouse).read().collect()
    assert (summary.interactions, summary.user_requests) == (2, 1)
    assert (summary.end_date - summary.start_date).days == 1


def test_merge_handles_out_of_order_and_replayed_runs(spark, warehouse, odd_dir):
    items_df = read_table(spark, odd_dir, "conversation_list")
    runs = list_landed_runs([items_df])
    for run_batch in (runs[2:], runs[:2], runs[1:3]):
        merge_list_items(filter_by_runs(items_df, run_batch), warehouse)
    assert_matches_spec(
        listed_sessions_table(warehouse).read(), "session_upsert_latest", odd_dir
    )
