"""Registry of the batch and streaming jobs that can be started by name."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from turnwise import plans, streaming
from turnwise.sources.tables import read_table, stream_table, table_path
from turnwise.streaming import budgets, ingest, reports, tags, visits
from turnwise.streaming.runner import StreamTarget

Job = Callable[[SparkSession, str], DataFrame]


class StreamingJob(NamedTuple):
    """A streaming job, its source tables, and whether it needs the tag catalog."""

    job: Callable[..., StreamingQuery]
    tables: tuple[str, ...]
    needs_catalog: bool = False

    def start(
        self, data_dir: str, target: StreamTarget, files_per_batch: int | None = None
    ) -> StreamingQuery:
        """Start the query, streaming new files from the source tables in ``data_dir``."""
        spark = target.warehouse.spark
        streams = [
            stream_table(spark, table_path(data_dir, table), table, files_per_batch)
            for table in self.tables
        ]
        catalog_args = (
            [read_table(spark, data_dir, "tag_catalog")] if self.needs_catalog else []
        )
        return self.job(*streams, target, *catalog_args)


STREAMS = {
    "interactions": StreamingJob(
        ingest.start_interaction_cleaning, ("user_interaction",)
    ),
    "details": StreamingJob(ingest.start_detail_ingest, ("conversation_details",)),
    "answers": StreamingJob(ingest.start_answer_feed, ("message_pages",)),
    "billing": StreamingJob(
        reports.start_billing, ("user_interaction", "genai_requests_usage")
    ),
    "call-flow": StreamingJob(reports.start_call_flow, ("conversation_list",)),
    "visits": StreamingJob(visits.start_visits, ("user_interaction",)),
    "budgets": StreamingJob(budgets.start_budget_alerts, ("genai_requests_usage",)),
    "tag-counts": StreamingJob(tags.start_tag_counts, ("tag_use",), needs_catalog=True),
    "tag-context": StreamingJob(
        tags.start_tag_context, ("tag_use", "user_interaction"), needs_catalog=True
    ),
}


def discover_jobs() -> dict[str, Job]:
    """Find all functions that take ``(spark, data_dir)`` and return a DataFrame, keyed by name."""
    jobs = {}
    for package in (plans, streaming):
        for module_info in pkgutil.walk_packages(
            package.__path__, f"{package.__name__}."
        ):
            module = importlib.import_module(module_info.name)
            jobs.update(inspect.getmembers(module, _is_job))
    return dict(sorted(jobs.items()))


def _is_job(member: object) -> bool:
    if not inspect.isfunction(member):
        return False
    signature = inspect.signature(member)
    has_job_params = list(signature.parameters) == ["spark", "data_dir"]
    return has_job_params and signature.return_annotation is DataFrame
