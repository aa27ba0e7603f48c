"""Parse raw API responses and validate that they are well-formed JSON objects."""

import re
import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    concat,
    explode,
    from_json,
    get,
    lit,
    size,
    when,
)
from pyspark.sql.types import ArrayType, BooleanType, StringType, StructType

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "fault",
}
# Envelope field names are randomized so that a payload cannot spoof the end of the envelope.
_VALUES, _END = (f"{name}_{uuid.uuid4().hex}" for name in ("values", "end"))


def with_parsed_json(
    rows: DataFrame, schema: StructType, json_col: str = "body"
) -> DataFrame:
    """Parse ``json_col`` with ``schema`` into a new ``doc`` column.

    ``doc`` is null unless the input is exactly one well-formed JSON object. Missing fields and
    fields with a mismatched type are null, and fields outside the schema are ignored.
    """
    # Parse inside a generator so that downstream filters do not each parse the JSON again.
    parsed = rows.select(
        "*", explode(array(_parse_json(json_col, schema))).alias("_parsed")
    )
    result = col("_parsed")
    # A type mismatch also marks a record as corrupt, so reparse corrupt records for syntax only.
    is_valid = (
        result["fault"].isNull() | _parse_json(json_col, StructType())["fault"].isNull()
    )
    values = result[_VALUES]
    is_single_object = (size(values) == 2) & get(values, 1)[_END]
    doc = values[0].dropFields(_END) if schema.names else values[0]
    return parsed.withColumn("doc", when(is_single_object & is_valid, doc)).drop(
        "_parsed"
    )


def _parse_json(json_col: str, schema: StructType) -> Column:
    """Parse the JSON inside an envelope, since ``from_json`` ignores trailing content."""
    value_schema = StructType([*schema]).add(_END, BooleanType())
    envelope_schema = (
        StructType().add(_VALUES, ArrayType(value_schema)).add("fault", StringType())
    )
    wrapped = concat(lit(f'{{"{_VALUES}":['), json_col, lit(f',{{"{_END}":true}}]}}'))
    return from_json(wrapped, envelope_schema, _STRICT_JSON_OPTIONS)


def to_column_name(field: str) -> str:
    """Convert a JSON field name to snake_case: ``deliveredAt`` becomes ``delivered_at``."""
    underscored = re.sub(r"(?<=[a-z0-9])(?=[A-Z])", "_", field)
    return re.sub(r"[^a-z0-9_]", "_", underscored.lower()) or "_"


def to_field_name(column: str) -> str:
    """Convert a column name to camelCase: ``delivered_at`` becomes ``deliveredAt``."""
    return re.sub(r"_([a-z])", lambda match: match[1].upper(), column)
