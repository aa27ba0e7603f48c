"""Data quality checks for incomplete listings, missing details and invalid records."""

from collections.abc import Sequence
from functools import partial, reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    coalesce,
    col,
    count,
    count_if,
    explode,
    greatest,
    lit,
    when,
)
from pyspark.sql.types import StructType

from turnwise.functions.numbers import total
from turnwise.functions.times import parse_date
from turnwise.operators.documents import with_parsed_json
from turnwise.plans.ingest.runs import (
    Run,
    list_landed_runs,
    filter_by_runs,
    run_label_column,
)
from turnwise.session import run_in_parallel
from turnwise.sources.schemas import TEXT, id_column, page_schema, struct_schema
from turnwise.sources.tables import read_table
from turnwise.storage.warehouse import Warehouse

REJECTS_TABLE = "rejected_records"
LISTING_AUDIT_TABLE = "incomplete_listings"
DETAIL_AUDIT_TABLE = "missing_details"


class CheckResult(NamedTuple):
    """The ``rows`` flagged by the named ``check`` and the ``table`` they are written to."""

    table: str
    check: str
    rows: DataFrame


def audit_listings(parsed_pages: DataFrame) -> DataFrame:
    """Report whether each listing's valid pages are contiguous from page 0 to a single last page.

    A page is valid if it has a content array. A failed attempt that was successfully retried does
    not make the listing incomplete.
    """
    is_valid = col("doc.content").isNotNull()
    page_counts = parsed_pages.groupBy("run_at", "listing_id", "page_no").agg(
        count("*").alias("landed"),
        count_if(is_valid).alias("good"),
        count_if(is_valid & col("doc.last")).alias("last"),
        total(array_size("doc.content")).alias("items"),
    )
    page_no = col("page_no").cast("long")
    is_present = col("good") > 0
    is_last = col("last") > 0
    max_page_no = F.max(when(is_present, page_no))
    missing_count = greatest(max_page_no + 1, lit(0)) - count_if(
        is_present & (page_no >= 0)
    )
    has_valid_end = (count_if(is_last) == 1) & (
        F.max(when(is_last, page_no)) == max_page_no
    )
    return page_counts.groupBy("run_at", "listing_id").agg(
        F.sum("landed").alias("landed_rows"),
        (F.sum("landed") - F.sum("good")).alias("bad_rows"),
        count_if(is_present).alias("pages"),
        (F.sum("good") - count_if(is_present)).alias("repeated_rows"),
        missing_count.alias("missing_pages"),
        count_if(is_last).alias("last_pages"),
        F.sum("items").alias("item_count"),
        ((missing_count == 0) & has_valid_end).alias("complete"),
    )


def audit_details(items: DataFrame, parsed_details: DataFrame) -> DataFrame:
    """Return sessions for which a run did not fetch exactly one parseable detail per list item."""
    listed = items.select("run_at", "session_code", lit(True).alias("is_item"))
    fetched = parsed_details.select(
        "run_at",
        col("original_session_code").alias("session_code"),
        col("doc").isNotNull().alias("readable"),
    )
    problem = (
        when(col("listed_items") == 0, "unlisted")
        .when(col("fetches") == 0, "missing")
        .when(col("readable_fetches") == 0, "unreadable")
        .when(col("readable_fetches") != col("listed_items"), "count_mismatch")
    )
    return (
        listed.unionByName(fetched, allowMissingColumns=True)
        .dropna(subset="session_code")
        .groupBy("run_at", "session_code")
        .agg(
            count("is_item").alias("listed_items"),
            count("readable").alias("fetches"),
            count_if("readable").alias("readable_fetches"),
        )
        .withColumn("problem", problem)
        .dropna(subset="problem")
    )


def find_rejected_items(items: DataFrame) -> CheckResult:
    """Find list items whose start time is missing or cannot be parsed as a date."""
    undated = items.filter(parse_date("conversation_started_at").isNull())
    rejects = _build_reject_rows(
        undated, "conversation_list", lit("no_date"), "conversation_started_at"
    )
    return CheckResult(REJECTS_TABLE, "items", rejects)


def find_malformed_details(parsed_details: DataFrame) -> CheckResult:
    """Find fetches whose body is not a well-formed JSON object."""
    malformed = parsed_details.filter(col("doc").isNull())
    rejects = _build_reject_rows(
        malformed, "conversation_details", lit("unreadable"), "body"
    )
    return CheckResult(REJECTS_TABLE, "details", rejects)


def find_malformed_list_pages(parsed_pages: DataFrame) -> CheckResult:
    """Find conversation list pages that are not a JSON object with a content array."""
    reason = when(col("doc").isNull(), "unreadable").otherwise("no_content")
    malformed = parsed_pages.filter(col("doc.content").isNull())
    rejects = _build_reject_rows(malformed, "conversation_pages", reason, "body")
    return CheckResult(REJECTS_TABLE, "list_pages", rejects)


def find_undated_details(fetches: DataFrame) -> CheckResult:
    """Find parseable fetches whose matching list item is missing or has no date."""
    undated = fetches.filter(col("doc").isNotNull() & col("date").isNull())
    reason = when(col("listed"), "no_date").otherwise("unlisted")
    rejects = _build_reject_rows(undated, "conversation_details", reason, "body")
    return CheckResult(REJECTS_TABLE, "detail_dates", rejects)


def find_rejected_pages(parsed_pages: DataFrame) -> CheckResult:
    """Find message pages that are unparseable or lack content, and undated items on valid pages."""
    reason = (
        when(col("doc").isNull(), "unreadable")
        .when(col("doc.content").isNull(), "no_content")
        .otherwise("no_date")
    )
    invalid_timestamps = F.filter(
        "doc.content.deliveredAt", lambda ts: parse_date(ts).isNull()
    )
    rejects = parsed_pages.withColumn(
        "fault", explode(coalesce(invalid_timestamps, array("body")))
    )
    return CheckResult(
        REJECTS_TABLE,
        "pages",
        _build_reject_rows(rejects, "message_pages", reason, "fault"),
    )


def drop_valid_page_bodies(parsed_pages: DataFrame) -> DataFrame:
    """Null out ``body`` except on pages without content, where ``find_rejected_pages`` needs it."""
    return parsed_pages.withColumn(
        "body", when(col("doc.content").isNull(), col("body"))
    )


def _build_reject_rows(
    df: DataFrame, source: str, reason: Column, raw_text_col: str
) -> DataFrame:
    return df.select(
        lit(source).alias("source"),
        col(id_column(source)).alias("record_id"),
        "run_at",
        reason.alias("reason"),
        col(raw_text_col).alias("raw_text"),
    )


def store_findings(
    warehouse: Warehouse, findings: Sequence[CheckResult], runs: Sequence[Run]
) -> None:
    """Overwrite each check's results for ``runs``, even when the new result is empty."""
    partition_cols = ["run", "found_by"]

    def write_table(table: str) -> None:
        table_results = [result for result in findings if result.table == table]
        overwrite_keys = {
            (run.label, result.check) for run in runs for result in table_results
        }
        stale_partitions = [
            part
            for part in warehouse.partitions(table)
            if tuple(part.values()) in overwrite_keys
        ]
        warehouse.drop_partitions(table, stale_partitions)
        labeled_dfs = [
            result.rows.withColumn("found_by", lit(result.check))
            for result in table_results
        ]
        df = filter_by_runs(reduce(DataFrame.union, labeled_dfs), runs).withColumn(
            "run", run_label_column()
        )
        warehouse.replace_partitions(
            table, df.hint("rebalance", *partition_cols), partition_cols
        )

    tables = {result.table for result in findings}
    run_in_parallel(warehouse.spark, [partial(write_table, table) for table in tables])


def quarantine_invalid_records(
    items: DataFrame, details: DataFrame, pages: DataFrame, warehouse: Warehouse
) -> None:
    """Write malformed or undated records to the reject table without loading valid records."""
    findings = [
        find_rejected_items(items),
        find_malformed_details(with_parsed_json(details, StructType())),
        find_rejected_pages(
            with_parsed_json(pages, page_schema(struct_schema(deliveredAt=TEXT)))
        ),
    ]
    store_findings(warehouse, findings, list_landed_runs([items, details, pages]))


def page_sequence_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each paginated message listing is complete."""
    pages = read_table(spark, data_dir, "message_pages")
    return audit_listings(with_parsed_json(pages, page_schema(StructType())))


def missing_details_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sessions in each run whose list items and detail fetches do not match."""
    details = with_parsed_json(
        read_table(spark, data_dir, "conversation_details"), StructType()
    )
    return audit_details(read_table(spark, data_dir, "conversation_list"), details)


def rejected_records_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every malformed or undated API record with its reject reason and raw text."""
    warehouse = Warehouse.scratch(spark)
    quarantine_invalid_records(
        read_table(spark, data_dir, "conversation_list"),
        read_table(spark, data_dir, "conversation_details"),
        read_table(spark, data_dir, "message_pages"),
        warehouse,
    )
    return warehouse.read(REJECTS_TABLE).drop("run", "found_by")
