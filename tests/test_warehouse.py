"""Tests for table and date-range overwrites and for the shared scratch directory."""

import os
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException

from tests.comparing import to_sorted_tuples, values
from tests.inputs import make_df, make_date
from turnwise.session import run_in_parallel, overriding
from turnwise.storage.scratch import materialize, shared_folder


@pytest.fixture
def store(spark, warehouse):
    """Return a helper that writes one report row per given day in March and reads the table back."""

    def store_report(days, **columns):
        rows = [(day and make_date(f"03-{day:02}"), *columns.values()) for day in days]
        schema = ", ".join(
            ["record_date date", *[f"{name} string" for name in columns]]
        )
        warehouse.store_report("report", make_df(spark, rows, schema))
        return [
            (day.day, *rest) for day, *rest in warehouse.read_report("report").collect()
        ]

    return store_report


def test_overwrites_entire_date_range_and_preserves_other_dates(store):
    store([1, 2, 3, 4, 9], note="old")
    expected = [(1, "old"), (2, "new"), (4, "new"), (9, "old")]
    assert store([4, 2], note="new") == expected
    assert store([4, 2], note="new") == expected


def test_files_outside_date_range_are_not_rewritten(store, warehouse):
    store([1], note="old")
    files_before = set(warehouse.read("report").inputFiles())
    store([2], note="new")
    assert files_before < set(warehouse.read("report").inputFiles())


def test_empty_batch_creates_missing_table_and_is_otherwise_noop(store):
    assert store([], note="none") == []
    store([1], note="old")
    assert store([], note="none", added="none") == [(1, "old")]


def test_null_date_is_rejected_before_writing(store, warehouse):
    store([1], note="old")
    with pytest.raises(ValueError, match="no record_date"):
        store([1, None], note="new")
    assert values(warehouse.read("report"), "note") == ["old"]


def test_schema_evolution_matches_by_name_and_adds_new_columns(store):
    store([1], note="a")
    store([2], added="x", note="b")
    assert store([3], added="y") == [(1, "a", None), (2, "b", "x"), (3, None, "y")]


def test_user_created_table_keeps_history_columns_and_settings(spark, warehouse, store):
    name = warehouse.full_name("report")
    spark.sql(
        f"CREATE TABLE {name} (own string, Note string, Record_Date date) USING orc "
        "PARTITIONED BY (Record_Date) TBLPROPERTIES ('team' = 'theirs')"
    )
    spark.sql(
        f"INSERT INTO {name} SELECT 'own', 'old', make_date(2024, 3, id) FROM range(1, 4)"
    )
    new_values = None, "new", "x"
    assert store([2, 4], note="new", added="x") == [
        (1, "own", "old", None),
        (2, *new_values),
        (4, *new_values),
    ]
    assert warehouse.properties("report") == {"team": "theirs"}
    assert all(file.endswith(".orc") for file in warehouse.read("report").inputFiles())
    assert spark.conf.get("spark.sql.sources.partitionOverwriteMode") == "STATIC"


def test_table_with_static_partition_overwrite_is_rejected(spark, warehouse, store):
    existing_df = spark.sql("SELECT 'theirs' AS note, DATE '2024-01-01' AS record_date")
    writer = existing_df.write.option("partitionOverwriteMode", "static").partitionBy(
        "record_date"
    )
    writer.saveAsTable(warehouse.full_name("report"))
    with pytest.raises(ValueError, match="would replace all"):
        store([1], note="ours")
    assert values(warehouse.read("report"), "note") == ["theirs"]


def test_replace_table_overwrites_data_and_schema(spark, warehouse):
    warehouse.replace_table("copy", spark.sql("SELECT 1 AS id, 'old' AS dropped"))
    warehouse.replace_table("copy", spark.sql("SELECT 'two' AS id"))
    assert to_sorted_tuples(warehouse.read("copy")) == [("two",)]


def test_failed_replace_preserves_existing_table(spark, warehouse):
    warehouse.replace_table("copy", spark.range(1))
    with pytest.raises(PySparkException, match="lost"):
        warehouse.replace_table(
            "copy", spark.range(9).filter("assert_true(id < 8, 'lost') IS NULL")
        )
    assert values(warehouse.read("copy"), "id") == [0]
    warehouse.replace_table("copy", spark.range(2))
    assert values(warehouse.read("copy"), "id") == [0, 1]


@pytest.mark.parametrize("statement", ["TBLPROPERTIES (", "RENAME TO"])
def test_interrupted_replace_leaves_complete_table(
    spark, warehouse, monkeypatch, statement
):
    def fail_on_statement(sql, original_sql=spark.sql):
        if statement in sql:
            raise ConnectionError
        return original_sql(sql)

    warehouse.replace_table("copy", spark.range(1))
    expected_ids = [0, 1] if statement == "RENAME TO" else [0]
    for size in (2, 3):
        with monkeypatch.context() as patch, pytest.raises(ConnectionError):
            patch.setattr(spark, "sql", fail_on_statement)
            warehouse.replace_table("copy", spark.range(size))
        assert values(warehouse.read("copy"), "id") == expected_ids
    warehouse.replace_table("copy", spark.range(4))
    assert values(warehouse.read("copy"), "id") == [0, 1, 2, 3]


def test_attach_resolves_relative_path_and_requires_it_to_exist(
    spark, warehouse, tmp_path
):
    path = os.path.relpath(tmp_path / "it's here")
    with pytest.raises(PySparkException, match="does not exist"):
        warehouse.attach("given", path)
    spark.range(3).write.parquet(path)
    warehouse.attach("given", path)
    assert warehouse.read("given").count() == 3


def test_materialize_writes_to_shared_folder(spark):
    files = materialize(spark.range(3)).inputFiles()
    assert files and all(
        shared_folder(spark).removeprefix("file:") in path for path in files
    )


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    sc = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    fake_spark = SimpleNamespace(
        sparkContext=sc, conf={"spark.checkpoint.dir": "hdfs:///shared/"}
    )
    assert shared_folder(fake_spark) == "hdfs:///shared"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(SimpleNamespace(sparkContext=sc, conf={}))


def test_parallel_actions_all_finish_before_failure_is_raised(spark):
    finished = []
    with pytest.raises(ZeroDivisionError):
        run_in_parallel(
            spark, [lambda: 1 / 0, lambda: finished.append(spark.range(5).count())]
        )
    assert finished == [5]


def test_overridden_conf_is_restored_after_failure(spark):
    original_conf = spark.conf.getAll
    overrides = {
        "spark.sql.shuffle.partitions": "77",
        "spark.sql.files.maxRecordsPerFile": "5",
    }
    with pytest.raises(KeyError), overriding(spark, overrides):
        assert spark.conf.getAll == original_conf | overrides
        raise KeyError
    assert spark.conf.getAll == original_conf


def test_task_writes_all_rows_when_partitions_exceed_open_file_limit(spark, warehouse):
    df = spark.range(400, numPartitions=1).selectExpr("id", "id % 40 AS part")
    warehouse.replace_partitions("many", df, ["part"])
    assert to_sorted_tuples(warehouse.read("many")) == [(i, i % 40) for i in range(400)]
