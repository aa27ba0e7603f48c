"""Tests for the database copy. In-memory Derby in Spark's JVM stands in for the source database."""

import uuid

import pytest

from tests.comparing import values
from tests.inputs import make_input_df, model_call, make_source
from turnwise.plans.ingest.snapshots import append_new_rows, copy_database
from turnwise.sources.tables import read_table

USAGE_TABLE = "genai_requests_usage"


@pytest.fixture
def url():
    return f"jdbc:derby:memory:test_{uuid.uuid4().hex};create=true"


def test_replayed_and_overlapping_batches_after_snapshot_add_no_duplicates(
    spark, warehouse
):
    calls = [model_call("s", 1, request_id=i) for i in range(5)]
    copy_database(
        make_source(spark, **{USAGE_TABLE: calls[:2]}), warehouse, [USAGE_TABLE]
    )
    for batch in (calls[:2], calls[1:4], calls[1:4], calls[3:]):
        append_new_rows(
            make_input_df(spark, USAGE_TABLE, batch), warehouse, USAGE_TABLE
        )
    assert values(warehouse.read(USAGE_TABLE), "request_id") == [0, 1, 2, 3, 4]
