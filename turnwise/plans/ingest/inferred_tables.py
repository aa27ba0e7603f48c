"""Tables whose schemas are inferred entirely from API responses."""

from collections.abc import Collection, Iterator
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    explode_outer,
    flatten,
    get_json_object,
    inline,
    lit,
    octet_length,
    spark_partition_id,
    struct,
    try_parse_json,
    when,
)
from pyspark.sql.types import ArrayType, DataType, StructField, StructType

from turnwise.functions.times import parse_date
from turnwise.operators.documents import with_parsed_json
from turnwise.operators.json_types import infer_types
from turnwise.plans.ingest import checks
from turnwise.plans.ingest.api import SchemaOptions, ingest_api
from turnwise.plans.ingest.conversations import CONVERSATION_TABLE, DERIVED_COLUMNS
from turnwise.plans.ingest.new_fields import (
    field_columns,
    map_fields_to_columns,
    resolve_field_types,
    get_stored_fields,
)
from turnwise.plans.ingest.runs import (
    DatedTable,
    Run,
    apply_runs,
    list_landed_runs,
    materialize_runs,
    filter_by_runs,
)
from turnwise.sources.schemas import TEXT, page_schema
from turnwise.sources.tables import ParquetSource, read_table
from turnwise.storage.journal import Journal
from turnwise.storage.warehouse import Warehouse

ITEM_TABLE = "listed_conversation"

_OUTPUT_SCHEMA = """
    date date, session_code string, duration_in_seconds bigint, satisfaction string,
    authenticated boolean, wait_seconds bigint, sentiment double,
    device struct<kind: string, version: bigint>, ticket_numbers array<bigint>
"""
_PROFILE_SCHEMA = "date date, field_path string, field_type string, value_count bigint"


def load_typed_items(
    pages: DataFrame, warehouse: Warehouse, runs: Collection[datetime] | None = None
) -> None:
    """Load dated items from conversation list pages, preserving each field's JSON type.

    Runs are applied oldest first and each overwrites its date range. A field is added to the table,
    or to its parent struct, in the first run where it is non-null. Malformed pages are written to
    the reject table.
    """
    selected_runs = [
        run for run in list_landed_runs([pages]) if runs is None or run.at in runs
    ]
    # Materialize to files, which are read in splits of bounded size. A cached partition would hold
    # an entire exploded source split, and every run would scan all of it.
    exploded = materialize_runs(_explode_items(filter_by_runs(pages, selected_runs)))
    malformed = exploded.filter(col("faulty").isNotNull()).select(
        "run_at", "listing_id", "faulty.*"
    )
    checks.store_findings(
        warehouse, [checks.find_malformed_list_pages(malformed)], selected_runs
    )
    items = exploded.drop("faulty").dropna(subset="date")

    def parse_items(df: DataFrame, run: Run) -> DataFrame:
        (inferred_type,) = infer_types(
            filter_by_runs(items, [run]), try_parse_json("item")
        )
        fields = (
            {f.name: f.dataType for f in inferred_type}
            if isinstance(inferred_type, StructType)
            else {}
        )
        field_types = resolve_field_types(warehouse, ITEM_TABLE, fields, {"date"})
        schema = StructType([StructField(*field) for field in field_types.items()])
        column_mapping = map_fields_to_columns(
            field_types, warehouse.schema(ITEM_TABLE), {"date"}
        )
        parsed = with_parsed_json(df, schema, "item")
        return parsed.select(*field_columns(col("doc"), schema, column_mapping), "date")

    size = octet_length("item")
    key = struct(spark_partition_id(), "listing_id", "item")
    if non_empty_runs := list_landed_runs([items]):
        table = DatedTable(ITEM_TABLE, items, parse_items, size, key)
        apply_runs(warehouse, Journal(), table, non_empty_runs)


def _explode_items(pages: DataFrame) -> DataFrame:
    """Return one row per ``item`` with its ``date``; pages without content go in ``faulty``."""
    parsed = with_parsed_json(pages, page_schema(TEXT))
    malformed_page = when(col("doc.content").isNull(), struct("doc", "body"))
    return (
        parsed.select(
            "run_at", "listing_id", malformed_page.alias("faulty"), "doc.content"
        )
        .withColumn("item", explode_outer("content"))
        .withColumn(
            "date", parse_date(get_json_object("item", "$.conversationStartedAt"))
        )
        .drop("content")
    )


def profile_conversations(conversations: DataFrame) -> DataFrame:
    """Return the type and non-null count of each scalar document field per date."""
    counts = [
        struct(
            lit(path).alias("path"),
            lit(kind.typeName()).alias("kind"),
            count.alias("n"),
        )
        for field, column in get_stored_fields(
            conversations.schema, DERIVED_COLUMNS
        ).items()
        for path, kind, count in _iter_scalar_fields(
            field, column.dataType, array(column.name)
        )
    ]
    counts_per_row = conversations.select("date", inline(array(*counts)))
    totals = counts_per_row.groupBy("date", "path", "kind").sum("n")
    return totals.toDF(*StructType.fromDDL(_PROFILE_SCHEMA).names).filter(
        col("value_count") > 0
    )


def _iter_scalar_fields(
    path: str, kind: DataType, values: Column
) -> Iterator[tuple[str, DataType, Column]]:
    """Yield the path, type and non-null count of each leaf in ``values``, an array of ``kind``."""
    if isinstance(kind, StructType):
        for field in kind:
            yield from _iter_scalar_fields(
                f"{path}.{field.name}", field.dataType, values[field.name]
            )
    elif isinstance(kind, ArrayType):
        yield from _iter_scalar_fields(
            path, kind.elementType, flatten(array_compact(values))
        )
    else:
        yield path, kind, F.size(array_compact(values))


def typed_field_evolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all runs and return the conversation list, with new fields in their inferred types."""
    warehouse = Warehouse.scratch(spark)
    output_schema = StructType.fromDDL(_OUTPUT_SCHEMA)
    load_typed_items(read_table(spark, data_dir, "conversation_pages"), warehouse)
    if not warehouse.exists(ITEM_TABLE):
        return spark.createDataFrame([], output_schema)
    return warehouse.read(ITEM_TABLE).to(output_schema)


def inferred_schema_bootstrap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the conversation table with a schema inferred from the first run, and profile it."""
    warehouse = Warehouse.scratch(spark)
    options = SchemaOptions(infer_conversations=True)
    source = ParquetSource(spark, data_dir)
    ingest_api(source, warehouse, tables=[CONVERSATION_TABLE], options=options)
    if not get_stored_fields(warehouse.schema(CONVERSATION_TABLE), DERIVED_COLUMNS):
        return spark.createDataFrame([], _PROFILE_SCHEMA)
    return profile_conversations(warehouse.read(CONVERSATION_TABLE))
