"""Tests for approximate aggregates against exact values computed in Python."""

import math
from collections import defaultdict
from datetime import timedelta

import pytest

from tests.comparing import assert_same_rows
from turnwise.plans.traffic.estimates import (
    approx_distinct_sessions,
    approx_duration_quantiles,
    daily_sketches,
    estimate_distinct_by_period,
    build_daily_sketch_rows,
)
from turnwise.sources.tables import read_table


@pytest.fixture(scope="module", params=["odd_dir", "large_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def dated_rows(spark, data_dir):
    interactions_df = (
        read_table(spark, data_dir, "user_interaction")
        .drop("text")
        .dropna(subset="create_date")
    )
    return (
        interactions_df.orderBy("create_date", "interaction_id").toArrow().to_pylist()
    )


def test_distinct_counts_are_within_five_percent(spark, data_dir, dated_rows):
    rows_by_period = defaultdict(list)
    for row in dated_rows:
        day = row["create_date"].date()
        period_starts = day, day - timedelta(day.weekday()), day.replace(day=1), None
        for period in zip(["day", "week", "month", "all"], period_starts):
            rows_by_period[period].append(row)

    actual = approx_distinct_sessions(spark, data_dir).collect()
    assert len(actual) == len(rows_by_period)
    for grain, start, interactions, sessions, callers in actual:
        rows = rows_by_period[grain, start]
        assert interactions == len(rows)
        for estimate, column in (sessions, "session_code"), (callers, "caller_ref"):
            assert estimate == pytest.approx(
                len({row[column] for row in rows} - {None}), rel=0.05
            )


def test_incremental_batches_merge_into_stored_daily_sketches(
    spark, warehouse, odd_dir
):
    interactions_df = read_table(spark, odd_dir, "user_interaction")
    sketches = daily_sketches(warehouse)
    for batch_df in interactions_df.randomSplit([1.0, 1.0], seed=0):
        sketches.merge(build_daily_sketch_rows(batch_df))
    assert_same_rows(
        estimate_distinct_by_period(sketches.read()),
        approx_distinct_sessions(spark, odd_dir),
    )


def test_quantiles_are_observed_durations_within_half_percent_rank_error(
    spark, data_dir, dated_rows
):
    rows_by_session = defaultdict(list)
    durations_by_channel = defaultdict(list)
    for row in dated_rows:
        rows_by_session[row["session_code"]].append(row)
    rows_by_session.pop(None, None)
    for rows in rows_by_session.values():
        start, end = (
            int(row["create_date"].timestamp()) for row in (rows[0], rows[-1])
        )
        durations_by_channel[rows[0]["channel_name"]].append(end - start)

    actual = approx_duration_quantiles(spark, data_dir).collect()
    assert len(actual) == 4 * len(durations_by_channel)
    for channel, percent, count, seconds in actual:
        durations = sorted(durations_by_channel[channel])
        min_rank = max(math.floor((percent - 0.5) * count / 100), 1)
        assert count == len(durations)
        assert (
            seconds
            in durations[min_rank - 1 : math.ceil((percent + 0.5) * count / 100)]
        )
