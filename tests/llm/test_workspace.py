"""Tests for workspace cleanup of intermediate tables and shuffle files."""

import os
import time
from pathlib import Path
from urllib.parse import urlparse

import pytest

from turnwise.llm.workspace import SHUFFLE_CLEANUP_CONF, Workspace
from turnwise.storage.scratch import materialize


def test_workspace_deletes_only_its_own_tables_on_failure(spark):
    with pytest.raises(ZeroDivisionError), Workspace(spark) as workspace:
        stored_df = workspace.store(spark.range(5))
        data_file = Path(urlparse(stored_df.inputFiles()[0]).path)
        result_df = materialize(stored_df)
        assert data_file.exists()
        raise ZeroDivisionError
    assert not data_file.exists() and result_df.count() == 5


def test_store_cleans_up_shuffle_files(spark):
    local_dirs = (
        spark._jvm.org.apache.spark.SparkEnv.get().blockManager().getLocalDiskDirs()
    )

    def list_shuffle_files():
        walks = (os.walk(local_dir) for local_dir in local_dirs)
        return {
            name
            for walk in walks
            for *_, names in walk
            for name in names
            if "shuffle" in name
        }

    existing_files = list_shuffle_files()
    with Workspace(spark) as workspace:
        shuffled_df = spark.range(1000).repartition(4, "id")
        stored_df = workspace.store(shuffled_df)
        deadline = time.monotonic() + 5
        while list_shuffle_files() - existing_files and time.monotonic() < deadline:
            time.sleep(0.05)
        assert not list_shuffle_files() - existing_files
        assert stored_df.count() == 1000
    assert [spark.conf.get(key) for key in SHUFFLE_CLEANUP_CONF] == ["false"]
