"""Transform pages of delivered messages into answer table rows.

Each item is parsed into a map with case-sensitive keys, so no field can fail a load or be lost.
Undeclared fields are promoted to columns; any that are not are kept in the ``other_fields`` map.
"""

from collections import defaultdict
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    array_except,
    coalesce,
    col,
    desc,
    explode,
    explode_outer,
    flatten,
    lit,
    map_filter,
    map_keys,
    size,
    spark_partition_id,
    struct,
    transform,
    when,
)
from pyspark.sql.types import MapType, VariantType

from turnwise.functions.columns import nested_literal
from turnwise.functions.times import parse_date
from turnwise.operators.documents import with_parsed_json
from turnwise.operators.json_types import infer_types, cast_via_json
from turnwise.operators.latest import top_per_group
from turnwise.plans.ingest.checks import CheckResult
from turnwise.plans.ingest.new_fields import (
    alias_with_field_comment,
    map_fields_to_columns,
    resolve_field_types,
)
from turnwise.plans.ingest.runs import DatedTable, Run, filter_by_runs, run_label_column
from turnwise.sources.schemas import DELIVERED_MESSAGE, TEXT, page_schema
from turnwise.storage.warehouse import Warehouse

ANSWER_TABLE = "answer"
UNUSUAL_PAGES_TABLE = "unusual_pages"

# Maximum number of undeclared fields promoted to columns per run, most frequent first.
# Items with more undeclared fields than this are excluded from field discovery.
MAX_NEW_COLUMNS_PER_RUN = 100

_DECLARED_COLUMNS = frozenset(
    {
        "message_id",
        "session_code",
        "delivered_at",
        "answer_name",
        "other_fields",
        "date",
    }
)


def parse_pages(pages: DataFrame) -> DataFrame:
    """Parse the declared envelope and item fields of each raw page into ``doc``."""
    return with_parsed_json(pages, page_schema(DELIVERED_MESSAGE))


def parse_pages_with_undeclared_fields(pages: DataFrame) -> DataFrame:
    """Parse like ``parse_pages``, but also keep each item's ``undeclared`` fields as variants."""

    def parse_item(fields: Column) -> Column:
        declared = [
            fields[f.name].try_cast(f.dataType).alias(f.name) for f in DELIVERED_MESSAGE
        ]
        undeclared = map_filter(
            fields, lambda name, _: ~name.isin(DELIVERED_MESSAGE.names)
        )
        return struct(*declared, undeclared.alias("undeclared"))

    parsed = with_parsed_json(pages, page_schema(MapType(TEXT, VariantType())))
    items = transform("doc.content", parse_item)
    return parsed.withColumn("doc", col("doc").withField("content", items))


def explode_page_items(parsed_pages: DataFrame) -> DataFrame:
    """Explode pages into one row per ``item``, with a nullable delivery ``date``."""
    items = parsed_pages.select(
        "run_at", "listing_id", explode("doc.content").alias("item")
    )
    return items.withColumn("date", parse_date("item.deliveredAt"))


def explode_dated_page_items(parsed_pages: DataFrame) -> DataFrame:
    """Return the rows of ``explode_page_items`` that have a non-null date."""
    return explode_page_items(parsed_pages).filter(col("date").isNotNull())


def discover_new_item_fields(parsed_pages: DataFrame) -> dict[str, list[str]]:
    """Return the undeclared fields to promote to columns, keyed by run label.

    ``parsed_pages`` must come from ``parse_pages_with_undeclared_fields``.
    """
    item_fields = explode_page_items(parsed_pages).select(
        "run_at", map_keys("item.undeclared").alias("names")
    )
    eligible_items = item_fields.filter(size("names") <= MAX_NEW_COLUMNS_PER_RUN)
    counts = (
        eligible_items.withColumn("field", explode("names"))
        .groupBy("run_at", "field")
        .count()
    )
    order_by = [desc("count"), "field"]
    top_fields = top_per_group(
        counts, ["run_at"], order_by, MAX_NEW_COLUMNS_PER_RUN, "rank"
    )
    fields_by_run = defaultdict(list)
    for label, field in sorted(
        top_fields.select(run_label_column(), "field").collect()
    ):
        fields_by_run[label].append(field)
    return dict(fields_by_run)


def unusual_pages(
    parsed_pages: DataFrame, new_fields: Mapping[str, list[str]]
) -> CheckResult:
    """Report pages with undeclared fields not promoted to columns, with a count of those fields."""
    field_names = transform("doc.content.undeclared", lambda fields: map_keys(fields))
    promoted = nested_literal(new_fields, "map<string, array<string>>")[
        run_label_column()
    ]
    unpromoted = array_except(
        flatten(array_compact(field_names)), coalesce(promoted, array())
    )
    counts = parsed_pages.select(
        "run_at", "listing_id", "page_no", size(unpromoted).alias("fields")
    )
    return CheckResult(UNUSUAL_PAGES_TABLE, "fields", counts.filter(col("fields") > 0))


def build_answer_table(
    parsed_pages: DataFrame,
    new_fields: Mapping[str, list[str]],
    warehouse: Warehouse,
    infer_schema: bool,
) -> DatedTable:
    """Define the answer table load. Each run adds its fields from ``discover_new_item_fields``.

    New columns default to strings, so they accept any value a later run sends. Types are inferred
    from the values if ``infer_schema`` is set or the table already has typed columns.

    Pages have no id, so duplicate pages are distinguished by their Spark partition id. Unlike a
    random number or a row number, it is stable across task retries.
    """
    records = explode_dated_page_items(parsed_pages)
    undeclared = col("item.undeclared")

    def build_run_rows(items: DataFrame, run: Run) -> DataFrame:
        fields = new_fields.get(run.label, [])
        stored_schema = warehouse.schema(ANSWER_TABLE)
        column_names = map_fields_to_columns(fields, stored_schema, _DECLARED_COLUMNS)
        values = {field: undeclared[field].cast(TEXT) for field in fields}
        has_typed_columns = any(
            c.dataType != TEXT for c in stored_schema if c.name in column_names.values()
        )
        if fields and (infer_schema or has_typed_columns):
            inferred_types = infer_types(
                filter_by_runs(records, [run]), *(undeclared[field] for field in fields)
            )
            inferred_types = dict(zip(fields, inferred_types))
            types = resolve_field_types(
                warehouse, ANSWER_TABLE, inferred_types, _DECLARED_COLUMNS
            )
            values = {
                field: cast_via_json(undeclared[field], data_type)
                for field, data_type in types.items()
            }
        extra_columns = [
            alias_with_field_comment(value, field, column_names[field])
            for field, value in values.items()
        ]
        other_fields = map_filter(undeclared, lambda name, _: ~name.isin(list(values)))
        other_fields = when(
            size(other_fields) > 0, other_fields.cast(MapType(TEXT, TEXT))
        )
        return build_answer_rows(
            items, [*extra_columns, other_fields.alias("other_fields")]
        )

    key = struct(
        spark_partition_id(), "listing_id", col("item").dropFields("undeclared")
    )
    return DatedTable(
        ANSWER_TABLE, records, build_run_rows, lit(len(_DECLARED_COLUMNS)), key
    )


def build_answer_rows(
    items: DataFrame, extra_columns: Sequence[Column] = ()
) -> DataFrame:
    """Build one row per delivered message and answer name.

    A message without answers produces one row with a null ``answer_name``.
    """
    return items.select(
        col("item.messageId").alias("message_id"),
        col("item.sessionCode").alias("session_code"),
        col("item.deliveredAt").alias("delivered_at"),
        *extra_columns,
        explode_outer("item.answerNames").alias("answer_name"),
        "date",
    )
