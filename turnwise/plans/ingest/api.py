"""API ingestion: load landed runs into the conversation, message, tags and answer tables.

Every run re-fetches the last 30 days, so loading a run overwrites its date range in each
table. Invalid records never fail a load; they are written to the reject and audit tables.
"""

from collections.abc import Collection, Mapping, Sequence
from contextlib import ExitStack
from datetime import datetime
from functools import partial, reduce
from itertools import chain
from typing import NamedTuple

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_distinct, lit

from turnwise.operators.json_types import allow_duplicate_keys
from turnwise.plans.ingest import answers, checks
from turnwise.plans.ingest.answers import ANSWER_TABLE
from turnwise.plans.ingest.checks import CheckResult
from turnwise.plans.ingest.conversations import (
    CONVERSATION_TABLE,
    MESSAGE_TABLE,
    build_detail_tables,
    parse_fetches,
)
from turnwise.plans.ingest.runs import (
    DatedTable,
    Run,
    apply_runs,
    get_dated_items,
    list_landed_runs,
    filter_by_runs,
    get_pending_runs,
)
from turnwise.plans.ingest.tags import TAGS_TABLE, build_tags_table
from turnwise.session import cached, run_in_parallel
from turnwise.sources.tables import ParquetSource, Source
from turnwise.storage.journal import Journal, Step
from turnwise.storage.warehouse import Warehouse

# Landed source tables for each target table.
INPUTS = {
    CONVERSATION_TABLE: ("conversation_list", "conversation_details"),
    MESSAGE_TABLE: ("conversation_list", "conversation_details"),
    TAGS_TABLE: ("conversation_list",),
    ANSWER_TABLE: ("message_pages",),
}

# Process larger backlogs in batches to limit the volume of cached parsed responses.
RUNS_AT_ONCE = 7

_LandedTables = Mapping[str, DataFrame]


class SchemaOptions(NamedTuple):
    """Schema inference options for the target tables.

    With ``infer_conversations``, a new conversation table infers its full schema from its first
    run. With ``typed_answers``, new fields of the answer table keep their JSON types.
    """

    infer_conversations: bool = False
    typed_answers: bool = False


class _Outputs(NamedTuple):
    """Target tables and check results derived from one response type."""

    tables: list[DatedTable]
    findings: list[CheckResult]


def ingest_api(
    source: Source,
    warehouse: Warehouse,
    runs: Collection[datetime] | None = None,
    tables: Collection[str] = tuple(INPUTS),
    journal: Journal | None = None,
    options: SchemaOptions = SchemaOptions(),
) -> list[Run]:
    """Load API runs into ``tables``, oldest first, and return the selected runs.

    ``runs`` selects landed runs by timezone-aware start time and defaults to all runs. With a
    persistent ``journal``, steps completed by an earlier call are skipped. Responses are parsed
    once for all tables, and the tables are written in parallel.
    """
    journal = journal or Journal()
    landed = {name: source.read(name) for table in tables for name in INPUTS[table]}
    selected_runs = [
        run
        for run in list_landed_runs(landed.values())
        if runs is None or run.at in runs
    ]
    pending_per_table = [
        get_pending_runs(journal, table, selected_runs) for table in tables
    ]
    runs_to_process = sorted(
        {
            *chain(*pending_per_table),
            *_get_pending_check_steps(journal, tables, selected_runs),
        }
    )
    for start in range(0, max(len(runs_to_process), 1), RUNS_AT_ONCE):
        batch = runs_to_process[start : start + RUNS_AT_ONCE]
        runs_by_table = {
            table: sorted({*pending} & {*batch})
            for table, pending in zip(tables, pending_per_table)
        }
        _load(
            landed,
            warehouse,
            journal,
            runs_by_table,
            _get_pending_check_steps(journal, tables, batch),
            options,
        )
    return selected_runs


def _get_pending_check_steps(
    journal: Journal, tables: Collection[str], runs: Sequence[Run]
) -> dict[Run, Step]:
    """Map each run whose check results are not yet stored to its journal step."""
    steps = {
        run: Step(run.label, f"checks_of_{'_'.join(sorted(tables))}") for run in runs
    }
    return {run: step for run, step in steps.items() if not journal.is_finished(step)}


def _load(
    landed: _LandedTables,
    warehouse: Warehouse,
    journal: Journal,
    runs_by_table: Mapping[str, Sequence[Run]],
    pending_checks: Mapping[Run, Step],
    options: SchemaOptions,
) -> None:
    """Load each table's pending runs and store check results for the runs in ``pending_checks``."""

    def get_inputs(*tables: str) -> _LandedTables:
        runs = sorted(
            {
                *pending_checks,
                *(run for table in tables for run in runs_by_table.get(table, [])),
            }
        )
        return {name: filter_by_runs(df, runs) for name, df in landed.items()}

    with allow_duplicate_keys(warehouse.spark), ExitStack() as caches:
        parsers = []
        if CONVERSATION_TABLE in runs_by_table or MESSAGE_TABLE in runs_by_table:
            detail_inputs = get_inputs(CONVERSATION_TABLE, MESSAGE_TABLE)
            parsers.append(
                partial(
                    _build_detail_outputs, detail_inputs, warehouse, caches, options
                )
            )
        if TAGS_TABLE in runs_by_table:
            parsers.append(partial(_build_item_outputs, get_inputs(TAGS_TABLE)))
        if ANSWER_TABLE in runs_by_table:
            page_inputs = get_inputs(ANSWER_TABLE)
            parsers.append(
                partial(_build_page_outputs, page_inputs, warehouse, caches, options)
            )
        outputs = run_in_parallel(warehouse.spark, parsers)

        tables = [
            table
            for output in outputs
            for table in output.tables
            if table.name in runs_by_table
        ]
        load_table = partial(apply_runs, warehouse, journal)
        writes = [
            partial(load_table, table, runs_by_table[table.name]) for table in tables
        ]
        findings = [result for output in outputs for result in output.findings]
        write_findings = partial(
            checks.store_findings, warehouse, findings, list(pending_checks)
        )
        writes.append(
            partial(journal.perform_together, pending_checks.values(), write_findings)
        )
        run_in_parallel(warehouse.spark, writes)


def _build_detail_outputs(
    landed: _LandedTables,
    warehouse: Warehouse,
    caches: ExitStack,
    options: SchemaOptions,
) -> _Outputs:
    items = landed["conversation_list"]
    table_schema = warehouse.schema(CONVERSATION_TABLE)
    fetches = _cache_eagerly(
        parse_fetches(landed["conversation_details"], items), caches
    )
    audit = CheckResult(
        checks.DETAIL_AUDIT_TABLE, "counts", checks.audit_details(items, fetches)
    )
    findings = [
        checks.find_malformed_details(fetches),
        checks.find_undated_details(fetches),
        audit,
    ]
    return _Outputs(
        build_detail_tables(fetches, table_schema, options.infer_conversations),
        findings,
    )


def _build_item_outputs(landed: _LandedTables) -> _Outputs:
    items = landed["conversation_list"]
    return _Outputs(
        [build_tags_table(get_dated_items(items))], [checks.find_rejected_items(items)]
    )


def _build_page_outputs(
    landed: _LandedTables,
    warehouse: Warehouse,
    caches: ExitStack,
    options: SchemaOptions,
) -> _Outputs:
    parsed_pages = answers.parse_pages_with_undeclared_fields(landed["message_pages"])
    pages = _cache_eagerly(checks.drop_valid_page_bodies(parsed_pages), caches)
    new_fields = answers.discover_new_item_fields(pages)
    incomplete_listings = checks.audit_listings(pages).filter(~col("complete"))
    audit = CheckResult(checks.LISTING_AUDIT_TABLE, "sequence", incomplete_listings)
    findings = [
        checks.find_rejected_pages(pages),
        audit,
        answers.unusual_pages(pages, new_fields),
    ]
    table = answers.build_answer_table(
        pages, new_fields, warehouse, options.typed_answers
    )
    return _Outputs([table], findings)


def _cache_eagerly(df: DataFrame, caches: ExitStack) -> DataFrame:
    """Cache and materialize ``df`` so that concurrent writes do not each recompute it.

    Long strings and nested values are not compressed at the default storage level. A serialized
    level lets ``spark.rdd.compress``, which PySpark enables by default, compress them.
    """
    caches.enter_context(cached(df.persist(StorageLevel.MEMORY_AND_DISK))).count()
    return df


def count_stored_rows_by_date(warehouse: Warehouse) -> DataFrame:
    """Count rows and distinct sessions per date in each of the four tables."""

    def read_session_codes(table: str) -> DataFrame:
        df = warehouse.read(table)
        preferred_col = "original_session_code"
        code_col = preferred_col if preferred_col in df.columns else "session_code"
        return df.select(
            lit(table).alias("table_name"), "date", col(code_col).alias("code")
        )

    return (
        reduce(DataFrame.union, map(read_session_codes, INPUTS))
        .groupBy("table_name", "date")
        .agg(count("*").alias("row_count"), count_distinct("code").alias("sessions"))
    )


def load_into_scratch(spark: SparkSession, data_dir: str, *tables: str) -> Warehouse:
    """Load all runs in ``data_dir`` into the given tables of a new scratch warehouse."""
    warehouse = Warehouse.scratch(spark)
    ingest_api(ParquetSource(spark, data_dir), warehouse, tables=tables)
    return warehouse


def api_ingest_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all runs into the four API tables and return their row and session counts per date."""
    warehouse = Warehouse.scratch(spark)
    ingest_api(ParquetSource(spark, data_dir), warehouse, journal=Journal(warehouse))
    return count_stored_rows_by_date(warehouse)


def conversation_table_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all runs and return the conversation table, with bot and user messages as arrays."""
    warehouse = load_into_scratch(spark, data_dir, CONVERSATION_TABLE)
    return warehouse.read(CONVERSATION_TABLE).drop("channel", "messages")


def message_table_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all runs and return the message table: one row per message and NLP response."""
    warehouse = load_into_scratch(spark, data_dir, MESSAGE_TABLE)
    return warehouse.read(MESSAGE_TABLE).drop("message", "response")


def tags_table_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all runs and return the tags table: one row per conversation, visited flow and tag."""
    return (
        load_into_scratch(spark, data_dir, TAGS_TABLE)
        .read(TAGS_TABLE)
        .drop("tags", "tag")
    )


def answer_table_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all runs and return the answer table: one row per delivered message and answer name."""
    df = load_into_scratch(spark, data_dir, ANSWER_TABLE).read(ANSWER_TABLE)
    if "locale" not in df.columns:
        df = df.withColumn("locale", lit(None).cast("string"))
    return df.select(
        "message_id", "session_code", "delivered_at", "locale", "answer_name", "date"
    )
