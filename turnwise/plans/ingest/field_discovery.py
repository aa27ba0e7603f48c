"""Discover the fields of API documents without a predefined schema."""

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    coalesce,
    col,
    collect_set,
    concat,
    create_map,
    explode,
    inline,
    is_variant_null,
    lit,
    map_entries,
    schema_of_variant,
    size,
    struct,
    to_json,
    transform,
    try_parse_json,
    when,
)
from pyspark.sql.types import StructType

from turnwise.operators.documents import with_parsed_json
from turnwise.operators.json_types import allow_duplicate_keys
from turnwise.sources.tables import read_table
from turnwise.storage.scratch import materialize

_LEVELS_PER_WRITE = 6
# Maps variant schema prefixes to type names. Any other prefix is treated as a double.
_JSON_TYPES = {
    "OBJ": "object",
    "ARR": "array",
    "STR": "string",
    "BOO": "boolean",
    "BIG": "long",
}


def discover_fields(responses: DataFrame) -> DataFrame:
    """Return the path and type of each non-null field per run, and the run it first appeared in.

    A path with conflicting JSON types falls back to ``string``, and its nested paths are omitted.
    """
    fields = _extract_field_paths(
        with_parsed_json(responses, StructType()).filter(col("doc").isNotNull())
    )
    observed_types = collect_set("kind")
    all_numeric = size(array_except(observed_types, lit(["long", "double"]))) == 0
    common_type = when(size(observed_types) == 1, F.max("kind")).when(
        all_numeric, "double"
    )
    field_types = fields.groupBy("run_at", "field_path").agg(
        common_type.alias("field_type")
    )
    conflicts = field_types.filter(col("field_type").isNull()).selectExpr(
        "run_at", "field_path AS parent"
    )
    conflict_descendants = fields.withColumn("parent", explode("parents")).join(
        conflicts, ["run_at", "parent"], "left_semi"
    )
    return (
        field_types.join(conflict_descendants, ["run_at", "field_path"], "left_anti")
        .fillna({"field_type": "string"})
        .withColumn(
            "first_run_at", F.min("run_at").over(Window.partitionBy("field_path"))
        )
    )


def _extract_field_paths(documents: DataFrame) -> DataFrame:
    """Return each run's field paths with their JSON types (``kind``) and ancestors (``parents``).

    Documents are flattened level by level in their input partitions, and only distinct results are
    shuffled. Nodes nested too deeply for one pass are serialized to JSON for the next.
    """
    nodes = documents.selectExpr(
        "run_at", "array() AS steps", "NULL AS kind", "body AS node"
    )
    pass_results = []
    with allow_duplicate_keys(documents.sparkSession):
        while not pass_results or not nodes.isEmpty():
            nodes = nodes.withColumn("node", try_parse_json("node"))
            for _ in range(_LEVELS_PER_WRITE):
                nodes = nodes.select("run_at", inline(_expand_node()))
            pass_results.append(
                materialize(nodes.withColumn("node", to_json("node")).distinct())
            )
            nodes = pass_results[-1].filter(col("node").isNotNull())
    path_prefixes = transform(
        "steps", lambda _, depth: array_join(F.slice("steps", 1, depth), ".")
    )
    return (
        reduce(DataFrame.union, pass_results)
        .filter(col("kind").isNotNull())
        .withColumn("field_path", array_join("steps", "."))
        .withColumn("parents", F.slice(path_prefixes, 2, size("steps")))
    )


def _expand_node() -> Column:
    """Return an array of the current row, with a null ``node``, and one row per child.

    Children are object fields or array elements. Array elements have a null ``kind``.
    """

    def build_row(path_segments: Column, json_type: Column, node: Column) -> Column:
        return struct(
            path_segments.alias("steps"), json_type.alias("kind"), node.alias("node")
        )

    def build_field_row(entry: Column) -> Column:
        type_names = create_map(
            *(lit(text) for pair in _JSON_TYPES.items() for text in pair)
        )
        json_type = coalesce(
            type_names[schema_of_variant(entry.value).substr(1, 3)], lit("double")
        )
        json_type = when(~is_variant_null(entry.value), json_type)
        return build_row(concat("steps", array(entry.key)), json_type, entry.value)

    node = col("node")
    path_segments = col("steps")
    fields = transform(
        map_entries(node.try_cast("map<string, variant>")), build_field_row
    )
    elements = transform(
        node.try_cast("array<variant>"),
        lambda e: build_row(path_segments, lit(None), e),
    )
    current_row = array(build_row(path_segments, col("kind"), lit(None)))
    return concat(current_row, coalesce(fields, elements, array()))


def detail_schema_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fields of each run's detail documents, showing when each first appeared."""
    return discover_fields(read_table(spark, data_dir, "conversation_details"))
