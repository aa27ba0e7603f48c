"""Schema evolution: store new API fields in their own columns."""

from collections.abc import Collection, Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql.types import DataType, NullType, StructField, StructType

from turnwise.operators.documents import to_column_name, to_field_name
from turnwise.operators.json_types import (
    is_unknown,
    cast_via_json,
    to_storable_type,
    widen_type,
)
from turnwise.storage.warehouse import Warehouse

_FIELD_COMMENT_PREFIX = "API field "


def alias_with_field_comment(value: Column, field: str, column: str) -> Column:
    """Alias a column and record its source API field in the column comment."""
    return value.alias(column, metadata={"comment": _FIELD_COMMENT_PREFIX + field})


def field_columns(
    parsed: Column, schema: StructType, column_names: Mapping[str, str]
) -> list[Column]:
    """Return one column per struct field, matched by position since names are case-insensitive."""
    renamed = parsed.cast(
        StructType([StructField(column_names[f.name], f.dataType) for f in schema])
    )
    return [
        alias_with_field_comment(renamed[column], field, column)
        for field, column in column_names.items()
    ]


def get_stored_fields(
    stored_schema: StructType, reserved: Collection[str]
) -> dict[str, StructField]:
    """Map API field names to their stored columns, excluding ``reserved`` columns.

    The field name comes from the column comment, falling back to the column name.
    """

    def get_field_name(column: StructField) -> str:
        comment = column.metadata.get("comment", "")
        return (
            comment[len(_FIELD_COMMENT_PREFIX) :]
            if comment.startswith(_FIELD_COMMENT_PREFIX)
            else to_field_name(column.name)
        )

    return {
        get_field_name(column): column
        for column in stored_schema
        if column.name.lower() not in reserved
    }


def map_fields_to_columns(
    fields: Iterable[str], stored_schema: StructType, reserved: Collection[str]
) -> dict[str, str]:
    """Map each field to its existing column, or to a new snake_case column name.

    A new name is prefixed with ``api_`` if it is already in use or is the canonical column name
    for a different spelling of the field (for example, ``Locale`` maps to ``api_locale``).
    """
    stored_fields = get_stored_fields(stored_schema, reserved)
    column_names = {}
    used_names = {*map(str.lower, stored_schema.names), *reserved}
    for field in fields:
        column = to_column_name(field)
        if field not in (column, to_field_name(column)):
            column = f"api_{column}"
        while column in used_names:
            column = f"api_{column}"
        column_names[field] = (
            stored_fields[field].name if field in stored_fields else column
        )
        used_names.add(column_names[field])
    return column_names


def resolve_field_types(
    warehouse: Warehouse,
    table: str,
    inferred_types: Mapping[str, DataType],
    reserved: Collection[str],
) -> dict[str, DataType]:
    """Return the storage type of each field that has had a value in this or an earlier run.

    The catalog cannot alter a column's type, so when a struct gains a field or an integer field
    becomes fractional, the date-partitioned table is rewritten once with the widened type.
    """
    stored_fields = get_stored_fields(warehouse.schema(table), reserved)
    types = {}
    widened = {}
    for field, data_type in inferred_types.items():
        data_type = widen_type(
            stored_fields[field].dataType if field in stored_fields else NullType(),
            data_type,
        )
        if not is_unknown(data_type):
            types[field] = to_storable_type(data_type)
            if field in stored_fields and types[field] != stored_fields[field].dataType:
                widened[stored_fields[field].name] = field
    if widened:
        df = warehouse.read(table)
        columns = [
            (
                alias_with_field_comment(
                    cast_via_json(df[name], types[widened[name]]), widened[name], name
                )
                if name in widened
                else df[name]
            )
            for name in df.columns
        ]
        warehouse.replace_table(table, df.select(columns), ["date"])
    return types
