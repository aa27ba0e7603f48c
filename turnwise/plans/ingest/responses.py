"""Execute API fetch tasks and store the responses of completed tasks.

A task fetches a paginated listing or one session's details. Its responses are stored only if all
of them are valid, so downstream consumers cannot mistake a partial listing for a complete one.
"""

import heapq
from collections.abc import Callable, Collection, Iterable, Iterator
from dataclasses import dataclass
from datetime import datetime
from functools import partial, reduce
from itertools import groupby
from typing import Protocol

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    count,
    count_if,
    lit,
    timestamp_micros,
    unix_micros,
    when,
)
from pyspark.sql.types import StructType

from turnwise.operators.documents import with_parsed_json
from turnwise.plans.ingest.runs import list_landed_runs
from turnwise.session import add_package_to_worker_path, run_in_parallel, overriding
from turnwise.sources import requests
from turnwise.sources.requests import MAX_ATTEMPTS, ResponseBodies, Reply
from turnwise.sources.schemas import INT, TABLES, TEXT, page_schema, struct_schema
from turnwise.sources.tables import ParquetSource, Source, create_if_missing, table_path
from turnwise.storage.scratch import materialize, scratch_folder

DETAILS = "conversation_details"
# For each response table, the column that identifies a task within a run.
TASK_KEYS = {
    "conversation_pages": "listing_id",
    DETAILS: "original_session_code",
    "message_pages": "listing_id",
}

_REPLY_SCHEMA = struct_schema(page_no=INT, attempts=INT, body=TEXT)
_REPLIES_PER_BATCH = 500
# A Python worker holds several copies of a batch, so cap the batch size in case bodies are large.
_BYTES_PER_BATCH = 2**20
_ARROW_BATCH_SETTINGS = {
    "spark.sql.execution.arrow.maxBytesPerBatch": str(_BYTES_PER_BATCH)
}


class Api(Protocol):
    """Interface for the reporting API or a substitute implementation."""

    def tasks(self, table: str, runs: Collection[datetime]) -> DataFrame:
        """Return one row per task in the given runs, with ``run_at`` and the table's task key."""

    def perform(self, table: str, tasks: DataFrame, attempts: int) -> DataFrame:
        """Execute the given tasks and return replies in the ``execute_fetch_tasks`` format."""


def fetch_responses(
    api: Api,
    folder: str,
    runs: Collection[datetime],
    attempts: int = MAX_ATTEMPTS,
    tables: Iterable[str] = tuple(TASK_KEYS),
) -> None:
    """Execute the pending tasks of the given runs and append one row per request.

    Rows of a failed task have null bodies and record the failing page in ``stopped_at``. The task
    is retried on the next call.
    """
    for table in tables:
        tasks = api.tasks(table, runs)
        keys = _keys(table)
        path = table_path(folder, table)
        spark = tasks.sparkSession
        create_if_missing(spark, path, _request_schema(table))
        pending_tasks = tasks.join(
            landed_bodies(spark, folder, table), keys, "left_anti"
        )
        with overriding(spark, _ARROW_BATCH_SETTINGS):
            replies = materialize(api.perform(table, pending_tasks, attempts))
        failed_tasks = replies.where(col("body").isNull()).selectExpr(
            *keys, "page_no AS stopped_at"
        )
        body_if_complete = when(col("stopped_at").isNull(), col("body"))
        request_log = replies.join(failed_tasks, keys, "left").withColumn(
            "body", body_if_complete
        )
        request_log.write.mode("append").parquet(path)


def read_request_log(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """Read all requests logged by ``fetch_responses`` for a table."""
    return spark.read.schema(_request_schema(table)).parquet(table_path(folder, table))


def landed_bodies(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """Return the raw responses of completed tasks."""
    return (
        read_request_log(spark, folder, table)
        .dropna(subset="body")
        .drop("attempts", "stopped_at")
    )


def execute_fetch_tasks(
    table: str,
    rows: DataFrame,
    execute_task: Callable[[Iterator[tuple]], Iterable[Reply]],
) -> DataFrame:
    """Call ``execute_task`` on each task's consecutive ``rows`` and return one row per reply."""
    key = TASK_KEYS[table]

    def process_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        input_rows = (row for batch in batches for row in batch.itertuples())
        tasks = groupby(input_rows, lambda row: (row.run_at, getattr(row, key)))
        replies = (
            (*task_id, *reply)
            for task_id, task_rows in tasks
            for reply in execute_task(task_rows)
        )
        while reply_batch := _next_batch(replies):
            yield pd.DataFrame(reply_batch)

    add_package_to_worker_path(rows.sparkSession)
    rows = rows.withColumn("run_at", unix_micros("run_at"))
    replies_df = rows.mapInPandas(
        process_partition,
        StructType([*rows.select(_keys(table)).schema, *_REPLY_SCHEMA]),
    )
    return replies_df.withColumn("run_at", timestamp_micros("run_at"))


def _next_batch(replies: Iterator[tuple]) -> list[tuple]:
    """Consume replies until the count or size limit is reached. Each tuple ends with its body."""
    batch, total_size = [], 0
    for reply in replies:
        batch.append(reply)
        total_size += len(reply[-1] or "")
        if len(batch) == _REPLIES_PER_BATCH or total_size >= _BYTES_PER_BATCH:
            break
    return batch


def _keys(table: str) -> list[str]:
    return ["run_at", TASK_KEYS[table]]


def _request_schema(table: str) -> StructType:
    key_fields = [TABLES[table][key] for key in _keys(table)]
    return StructType([*key_fields, *_REPLY_SCHEMA]).add("stopped_at", INT)


@dataclass(frozen=True)
class RecordedApi:
    """Replays recorded responses to simulate a fetch without calling the API.

    Each attempt consumes the next recorded response for its request. Invalid responses are
    replayed first, which is the worst-case order.
    """

    source: Source

    def tasks(self, table: str, runs: Collection[datetime]) -> DataFrame:
        """Return one task per recorded listing or, for details, per listed session."""
        df = self.source.read("conversation_list" if table == DETAILS else table)
        df = df.withColumnRenamed("session_code", TASK_KEYS[DETAILS]).select(
            _keys(table)
        )
        return df.where(col("run_at").isin(list(runs))).dropna().distinct()

    def perform(self, table: str, tasks: DataFrame, attempts: int) -> DataFrame:
        """Replay each task's responses, holding only a few in memory at a time."""
        recorded = self.source.read(table)
        page_no = lit(0) if table == DETAILS else col("page_no")
        recorded = recorded.where(page_no >= 0).select(
            *_keys(table), page_no.alias("page_no"), "body"
        )
        rows = tasks.join(recorded, _keys(table), "left").fillna({"page_no": 0})
        sorted_df = rows.repartition(*_keys(table)).sortWithinPartitions(
            *_keys(table), "page_no"
        )
        return execute_fetch_tasks(
            table,
            sorted_df,
            partial(_replay, paged=table != DETAILS, attempts=attempts),
        )


def _replay(rows: Iterator[tuple], paged: bool, attempts: int) -> Iterable[Reply]:
    parse_body = requests.read_page if paged else requests.read_document
    pages = groupby(rows, lambda row: row.page_no)

    def get_page_bodies(requested_page: int) -> ResponseBodies:
        page_no, page_rows = next(pages, (None, ()))
        bodies = (row.body or "" for row in page_rows if page_no == requested_page)
        return iter(
            heapq.nsmallest(
                attempts, bodies, lambda body: (parse_body(body) is not None, body)
            )
        )

    if paged:
        return requests.paginate_listing(get_page_bodies, attempts)
    return [requests.request_document(get_page_bodies(0), attempts)]


def summarise_fetch(spark: SparkSession, folder: str) -> DataFrame:
    """Count tasks, failed tasks, attempts, and landed bodies and items per table and run."""

    def summarise_table(table: str) -> DataFrame:
        request_log = read_request_log(spark, folder, table)
        item_count = col("body").isNotNull().cast("int")
        if table != DETAILS:
            request_log = with_parsed_json(request_log, page_schema(TEXT))
            item_count = array_size("doc.content")
        task_stats = request_log.groupBy(_keys(table)).agg(
            F.sum("attempts").alias("attempts"),
            count("body").alias("bodies"),
            coalesce(F.sum(item_count), lit(0)).alias("items"),
        )
        return task_stats.groupBy(lit(table).alias("source"), "run_at").agg(
            count("*").alias("tasks"),
            count_if(col("bodies") == 0).alias("failed_tasks"),
            F.sum("attempts").alias("attempts"),
            F.sum("bodies").alias("landed_bodies"),
            F.sum("items").alias("landed_items"),
        )

    return reduce(DataFrame.union, map(summarise_table, TASK_KEYS))


def api_fetch_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate a fetch from recorded responses and summarise task outcomes and attempt counts."""
    source = ParquetSource(spark, data_dir)
    folder = scratch_folder(spark, "responses")
    runs = [
        run.at
        for run in list_landed_runs(map(source.read, ["conversation_list", *TASK_KEYS]))
    ]
    fetch = partial(fetch_responses, RecordedApi(source), folder, runs)
    run_in_parallel(spark, [partial(fetch, tables=[table]) for table in TASK_KEYS])
    return summarise_fetch(spark, folder)
