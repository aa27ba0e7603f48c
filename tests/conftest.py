"""Shared fixtures for the Spark session, warehouse and input directories."""

import os
from pathlib import Path

import pytest
from pyspark.sql import DataFrameWriter

from tests.inputs import write_tables
from tests.odd_rows import generate_edge_case_tables
from turnwise.operators import skew
from turnwise.session import build_session
from turnwise.storage.warehouse import Warehouse

# The tests run thousands of tiny jobs. These settings reduce the per-job overhead.
JVM_OPTIONS = (
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC -Xms2g"
)
SMALL_JOB_CONF = {
    "spark.buffer.pageSize": "1m",
    "spark.sql.shuffle.partitions": "4",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "5000",
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "1000",
    "spark.sql.ui.explainMode": "simple",
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Spark session in a time zone far from UTC, since results must not depend on the time zone."""
    warehouse_dir = tmp_path_factory.mktemp("spark")
    conf = {
        "spark.sql.session.timeZone": "Pacific/Chatham",
        "spark.sql.warehouse.dir": str(warehouse_dir),
        "spark.driver.memory": "8g",
        "spark.driver.extraJavaOptions": f"{JVM_OPTIONS} -Dderby.system.home={warehouse_dir}",
        "spark.executorEnv.PYTHONPATH": str(Path(__file__).parents[1]),
        "spark.ui.showConsoleProgress": "false",
        "spark.log.level": "FATAL",
    }
    session = build_session("local[*]", conf | SMALL_JOB_CONF)
    yield session
    session.stop()


@pytest.fixture
def warehouse(spark):
    return Warehouse.scratch(spark)


@pytest.fixture
def small_slices(monkeypatch):
    """Lower the hot-key threshold to about ten rows."""
    monkeypatch.setattr(skew, "SLICE_ROWS", 10)
    monkeypatch.setattr(skew, "SAMPLES_PER_SLICE", 5)


@pytest.fixture
def sorted_writes(monkeypatch):
    """Map each written table's name to whether any of its write stages included a sort."""
    has_sort_by_table = {}
    original_insert = DataFrameWriter.insertInto

    def record_sort_and_insert(writer, name, overwrite):
        df, table = writer._df, name.split("`")[-2]
        explain_sql = f"EXPLAIN INSERT OVERWRITE {name} SELECT * FROM {{rows}}"
        aliased_df = df.toDF(*[f"column{i}" for i in range(len(df.columns))])
        (plan,) = df.sparkSession.sql(explain_sql, rows=aliased_df).first()
        assert "WriteFiles" in plan
        has_sort_by_table[table] = (
            has_sort_by_table.get(table, False) or "Sort [" in plan.split("Exchange")[0]
        )
        original_insert(writer, name, overwrite)

    monkeypatch.setattr(DataFrameWriter, "insertInto", record_sort_and_insert)
    return has_sort_by_table


def _sample_data_dir(scale_factor: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            f"set TEST_DATA_DIR to the folder that holds {scale_factor}", pytrace=False
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], scale_factor)


@pytest.fixture(scope="session")
def sample_dir():
    """Dataset with three months of traffic from a small help desk."""
    return _sample_data_dir("sf0.01")


@pytest.fixture(scope="session")
def large_dir():
    """Dataset large enough to train models, with a skewed session that exceeds one slice."""
    return _sample_data_dir("sf0.1")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("odd"), **generate_edge_case_tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"))
