"""The nightly run: database copy, API ingest and both daily reports."""

from collections.abc import Callable
from contextlib import suppress
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from turnwise.plans.billing.report import (
    BILLING_INPUTS,
    BILLING_TABLE,
    write_billing_report,
)
from turnwise.plans.call_flow.report import CALL_FLOW_TABLE, write_call_flow_report
from turnwise.plans.ingest.answers import ANSWER_TABLE
from turnwise.plans.ingest.api import ingest_api
from turnwise.plans.ingest.runs import list_landed_runs
from turnwise.plans.ingest.snapshots import copy_table
from turnwise.plans.ingest.tags import TAGS_TABLE
from turnwise.session import run_in_parallel
from turnwise.sources.schemas import API_TABLES, DATABASE_TABLES
from turnwise.sources.tables import ParquetSource, Source
from turnwise.storage.journal import Journal, Step, JobStopped
from turnwise.storage.warehouse import Warehouse


def run_nightly(
    database: Source,
    api: Source,
    warehouse: Warehouse,
    run_label: str,
    should_stop: Callable[[Step], bool] | None = None,
    top_up: bool = False,
) -> None:
    """Refresh the four database snapshots, the four API tables and the two reports.

    Rerunning with the same ``run_label`` skips completed steps and retries partially written ones.
    A new label takes fresh snapshots and ingests only unprocessed API runs. Each report starts once
    its own inputs are complete. With ``top_up``, the database's log tables are copied
    incrementally.
    """
    journal = Journal(warehouse, should_stop)

    def run_billing_pipeline() -> None:
        def run_copy_step(table: str) -> None:
            action = partial(copy_table, database, warehouse, table, top_up)
            journal.perform(Step(run_label, table), action)

        run_in_parallel(
            warehouse.spark,
            [partial(run_copy_step, table) for table in DATABASE_TABLES],
        )
        dependencies = [Step(run_label, table) for table in BILLING_INPUTS]
        write_report = partial(write_billing_report, warehouse)
        journal.perform(
            Step(run_label, BILLING_TABLE), write_report, after=dependencies
        )

    def run_call_flow_pipeline() -> None:
        runs = ingest_api(api, warehouse, journal=journal)
        dependencies = [Step(run.label, TAGS_TABLE) for run in runs]
        write_report = partial(write_call_flow_report, warehouse)
        journal.perform(
            Step(run_label, CALL_FLOW_TABLE), write_report, after=dependencies
        )

    run_in_parallel(warehouse.spark, [run_billing_pipeline, run_call_flow_pipeline])


def build_daily_overview(warehouse: Warehouse) -> DataFrame:
    """Join the key metrics of the stored billing and call-flow reports by date."""
    billing = warehouse.read(BILLING_TABLE).select(
        "record_date",
        "total_duration_minutes",
        "token_usage",
        "conversation_count",
        "text_request",
    )
    call_flow = warehouse.read(CALL_FLOW_TABLE).select(
        "record_date", "call_offered", "ivr_agent_offered", "ivr_call_contained", "aht"
    )
    return billing.join(call_flow, "record_date", "full")


def nightly_run_with_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interrupt and restart the nightly run to exercise recovery, and return the daily overview."""
    source = ParquetSource(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    last_run = list_landed_runs(source.read(table) for table in API_TABLES)[-1:]
    stop_steps = {
        Step(run.label, table)
        for run in last_run
        for table in (TAGS_TABLE, ANSWER_TABLE)
    }
    with suppress(JobStopped):
        run_nightly(source, source, warehouse, "drill", lambda step: step in stop_steps)
    run_nightly(source, source, warehouse, "drill")
    return build_daily_overview(warehouse)
