"""Tests that skew-aware operators split large groups and match their standard equivalents."""

import math
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    date_add,
    desc,
    lead,
    least,
    lit,
    spark_partition_id,
    struct,
)

from tests.comparing import assert_matches_spec, assert_same_rows, to_sorted_tuples
from tests.inputs import fetch, make_input_df, make_df, item, make_date
from turnwise.jobs import discover_jobs
from turnwise.operators import skew, writers
from turnwise.operators.latest import latest_per_key, top_per_group
from turnwise.operators.ordered import with_preceding_max, with_next_row, with_position
from turnwise.operators.percentiles import exact_percentiles
from turnwise.plans.ingest.conversations import parse_fetches
from turnwise.plans.ingest.runs import get_dated_items
from turnwise.plans.ingest.tags import build_tag_rows, build_tags_table
from turnwise.session import overriding
from turnwise.storage.scratch import materialize

ORDER_COLUMNS = ["time", "id"]


@pytest.fixture(scope="module")
def events(spark):
    """Return skewed events: a third share a hot key, a third have a null key, and most times tie."""
    rng = random.Random(0)
    keys = ["hot"] * 50 + [None] * 50 + [f"k{i}" for i in range(50)]
    amounts = [None, 0, *range(-500, 500, 7), 2**62, 2**62 + 1]
    rows = [
        (rng.choice(keys), rng.choice([-3, 0, 0, 0, 9]), i, rng.choice(amounts))
        for i in range(900)
    ]
    rows.append(("only nulls", 0, -1, None))
    return materialize(
        make_df(spark, rows, "key string, time long, id long, amount long")
    )


@pytest.fixture
def many_tasks(spark):
    """Use many shuffle partitions, with AQE coalescing and automatic broadcast joins disabled."""
    settings = {
        "spark.sql.shuffle.partitions": "32",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with overriding(spark, settings):
        yield


def max_partition_share(df):
    partition_sizes = Counter(
        row[0] for row in df.select(spark_partition_id(), "*").collect()
    )
    return max(partition_sizes.values()) / partition_sizes.total()


@pytest.mark.parametrize("keys", [["key"], []])
def test_sliced_windows_match_standard_windows(events, small_slices, keys):
    window = Window.partitionBy(*keys).orderBy(*ORDER_COLUMNS)
    preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
    assert_same_rows(
        with_position(events, keys, ORDER_COLUMNS, "found"),
        events.withColumn("found", count("*").over(preceding_window)),
    )
    assert_same_rows(
        with_preceding_max(events, keys, ORDER_COLUMNS, col("amount"), "found"),
        events.withColumn("found", F.max("amount").over(preceding_window)),
    )
    assert_same_rows(
        with_next_row(events, keys, ORDER_COLUMNS, ["amount"], "found"),
        events.withColumn("found", lead(struct(*ORDER_COLUMNS, "amount")).over(window)),
    )


def test_hash_collisions_do_not_merge_keys(events, small_slices, monkeypatch):
    monkeypatch.setattr(skew, "key_hash", lambda keys: lit(7).cast("long"))
    next_row = lead(struct(*ORDER_COLUMNS)).over(
        Window.partitionBy("key").orderBy(*ORDER_COLUMNS)
    )
    actual_df = with_next_row(events, ["key"], ORDER_COLUMNS, [], "next")
    assert_same_rows(actual_df, events.withColumn("next", next_row))


def test_hot_keys_are_split_across_partitions(events, small_slices, many_tasks):
    key_counts_df = events.groupBy("key").count()
    assert (
        max_partition_share(skew.null_safe_join(events, key_counts_df, ["key"])) > 0.3
    )
    assert (
        max_partition_share(
            skew.salted_lookup_join(events, key_counts_df, ["key"], "id")
        )
        < 0.15
    )
    assert (
        max_partition_share(with_position(events, ["key"], ORDER_COLUMNS, "position"))
        < 0.15
    )
    assert (
        max_partition_share(with_next_row(events, ["key"], ORDER_COLUMNS, [], "next"))
        < 0.15
    )


def test_salted_lookup_join_matches_unsalted_join(events, small_slices):
    key_counts_df = events.filter(~col("key").eqNullSafe("k1")).groupBy("key").count()
    expected_df = skew.null_safe_join(events, key_counts_df, ["key"], "left")
    assert_same_rows(
        skew.salted_lookup_join(events, key_counts_df, ["key"], "id"), expected_df
    )


def test_sample_size_is_bounded_for_large_tables(spark, small_slices, monkeypatch):
    monkeypatch.setattr(skew, "MAX_SLICES", 20)
    sample = skew.summarise_sample(spark.range(100_000), lambda df: df)
    assert 0.5 < len(sample) / (20 * skew.SAMPLES_PER_SLICE) < 1.5


@pytest.mark.parametrize(
    "name",
    [
        "billing_late_row_refresh",
        "bot_response_latency",
        "conversation_table_load",
        "escalation_funnel",
        "interaction_session_spans",
        "repeat_contact_rate",
        "session_transcripts",
        "token_request_attribution",
    ],
)
def test_job_results_are_unchanged_when_groups_are_split(
    spark, odd_dir, small_slices, name
):
    assert_matches_spec(discover_jobs()[name](spark, odd_dir), name, odd_dir)


def test_exact_percentiles_match_nearest_rank_reference(events):
    groups = defaultdict(list)
    for key, amount in to_sorted_tuples(events, "key", "amount"):
        groups[key] += [] if amount is None else [amount]
    percents = {"p1": 1, "p50": 50, "p99": 99, "p100": 100}

    def compute_percentile(sorted_values, percent):
        return (
            sorted_values[math.ceil(percent * len(sorted_values) / 100) - 1]
            if sorted_values
            else None
        )

    expected = {
        key: [compute_percentile(groups[key], p) for p in percents.values()]
        for key in groups
    }
    actual = exact_percentiles(events, ["key"], "amount", percents).collect()
    assert {key: percentiles for key, *percentiles in actual} == expected


def test_latest_per_key_preserves_nulls_in_latest_row(events):
    expected_df = top_per_group(
        events, ["key"], [desc("time"), desc("id")], 1, "rank"
    ).drop("rank")
    assert_same_rows(latest_per_key(events, ["key"], ORDER_COLUMNS), expected_df)


def test_repartition_splits_only_skewed_dates_across_writers(spark, monkeypatch):
    monkeypatch.setattr(writers, "VALUES_PER_WRITER", 300)
    date_col = date_add(
        lit(make_date("03-01")), least(col("id") / 100, lit(10)).cast("int")
    )
    df = spark.range(3000).withColumn("date", date_col)
    repartitioned_df = writers.repartition_by_date(
        df, "date", dict(df.groupBy("date").count().collect()), "id"
    )
    assert repartitioned_df.count() == 3000
    assert max_partition_share(repartitioned_df) < 0.15
    assert (
        repartitioned_df.select(spark_partition_id(), "date").distinct().count()
        <= 11 + 11
    )


@pytest.mark.parametrize("light_rows", [1, 7])
def test_dates_per_task_stay_below_sort_fallback_threshold(spark, light_rows):
    date_col = date_add(
        lit(make_date("03-01")), least(col("id") / light_rows, lit(60)).cast("int")
    )
    df = spark.range(100_000).withColumn("date", date_col)
    repartitioned_df = writers.repartition_by_date(
        df, "date", dict(df.groupBy("date").count().collect()), "id"
    )
    task_dates_df = repartitioned_df.select(
        spark_partition_id().alias("task"), "date"
    ).distinct()
    max_open_files = int(
        writers.CONCURRENT_WRITERS_CONF["spark.sql.maxConcurrentOutputFileWriters"]
    )
    assert (
        max(Counter(row.task for row in task_dates_df.collect()).values())
        < max_open_files
    )
    assert repartitioned_df.count() == 100_000


def test_oversized_list_item_is_chunked_and_expands_to_same_rows(spark):
    names = [f"name{i}" for i in range(100)]
    rows = [
        item("huge", "03-01", *names, flows_travelled_names=names),
        item("plain", "03-01"),
    ]
    items_df = get_dated_items(make_input_df(spark, "conversation_list", rows))
    table = build_tags_table(items_df)
    assert to_sorted_tuples(table.records.groupBy("session_code").count()) == [
        ("huge", 100),
        ("plain", 1),
    ]
    assert_same_rows(
        table.expand(table.records, None).drop("tags"),
        build_tag_rows(items_df).drop("tags"),
    )


def test_fetches_without_date_or_body_are_kept_and_spread_across_partitions(
    spark, monkeypatch
):
    monkeypatch.setattr(writers, "VALUES_PER_WRITER", 50)
    rows = [
        fetch(session_code, body)
        for session_code in ("s", "stray", None)
        for body in [None, "", "{}"] * 100
    ]
    items_df = make_input_df(spark, "conversation_list", [item("s", "03-01")])
    fetches_df = parse_fetches(
        make_input_df(spark, "conversation_details", rows), items_df
    )
    assert to_sorted_tuples(fetches_df.groupBy("date").count()) == [
        (None, 600),
        (make_date("03-01"), 300),
    ]
    assert max_partition_share(fetches_df) < 0.15
