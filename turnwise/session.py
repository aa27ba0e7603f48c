"""Helpers for building a Spark session and sharing it between independent jobs."""

import os
import threading
from collections.abc import Callable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from pathlib import Path

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Unlike the default INT96 encoding, this supports predicate pushdown on timestamps.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
}

_override_lock = threading.Lock()
# Active config overrides: (session, config key) -> (original value, reference count).
_overrides: dict[tuple[SparkSession, str], tuple[str | None, int]] = {}


def build_session(
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
    metastore: bool = False,
) -> SparkSession:
    """Return a session with the library's default config, overridden by ``settings``.

    With ``metastore``, tables are registered in the Hive metastore and persist across processes.
    """
    builder = SparkSession.builder.appName("turnwise").config(
        map={**SETTINGS, **(settings or {})}
    )
    if master:
        builder = builder.master(master)
    if metastore:
        builder = builder.enableHiveSupport()
    return builder.getOrCreate()


def add_package_to_worker_path(spark: SparkSession) -> None:
    """Add this package to the Python workers' ``PYTHONPATH`` when running in local mode."""
    sc = spark.sparkContext
    if sc.master.startswith("local"):
        paths = sc.environment.get("PYTHONPATH", "").split(os.pathsep)
        paths.append(str(Path(__file__).parents[1]))
        sc.environment["PYTHONPATH"] = os.pathsep.join(
            filter(None, dict.fromkeys(paths))
        )


def run_in_parallel(
    spark: SparkSession, actions: Sequence[Callable[[], object]]
) -> list:
    """Run independent Spark actions concurrently and return their results in order.

    All actions run to completion before the first failure, if any, is raised.
    """
    with ThreadPoolExecutor(max(len(actions), 1)) as pool:
        futures = [
            pool.submit(_with_job_properties(spark, action)) for action in actions
        ]
    return [future.result() for future in futures]


def _with_job_properties(
    spark: SparkSession, action: Callable[[], object]
) -> Callable[[], object]:
    """Propagate the caller's job group and tags to the thread that will run ``action``."""
    decorator = inheritable_thread_target(spark)
    return decorator(action) if callable(decorator) else action


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` within the block and unpersist on exit. Lost partitions are recomputed.

    A DataFrame that is already persisted keeps its storage level within the block.
    """
    if not rows.is_cached:
        rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


@contextmanager
def overriding(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override session config within the block.

    Threads may use this concurrently if they set the same values. Overrides are reference
    counted, so the last thread to exit restores the originals.
    """
    with _override_lock:
        for key, value in settings.items():
            original, ref_count = _overrides.get((spark, key)) or (
                spark.conf.get(key, None),
                0,
            )
            spark.conf.set(key, value)
            _overrides[spark, key] = original, ref_count + 1
    try:
        yield
    finally:
        with _override_lock:
            for key in settings:
                original, ref_count = _overrides.pop((spark, key))
                if ref_count > 1:
                    _overrides[spark, key] = original, ref_count - 1
                elif original is None:
                    spark.conf.unset(key)
                else:
                    spark.conf.set(key, original)
