"""Schema inference and type widening for JSON values."""

import re
from contextlib import AbstractContextManager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import from_json, schema_of_variant_agg, struct, to_json
from pyspark.sql.types import (
    ArrayType,
    DataType,
    DoubleType,
    FractionalType,
    NullType,
    NumericType,
    StringType,
    StructField,
    StructType,
    VariantType,
)

from turnwise.session import overriding


def allow_duplicate_keys(spark: SparkSession) -> AbstractContextManager:
    """Temporarily allow duplicate variant keys, keeping the last value as in other JSON parsing."""
    return overriding(spark, {"spark.sql.variant.allowDuplicateKeys": "true"})


def infer_types(rows: DataFrame, *values: Column) -> list[DataType]:
    """Infer the data type of each variant column across all rows.

    Integers map to long, other numbers to double, and mixed types to string. Values that are always
    null map to ``NullType``.
    """
    with allow_duplicate_keys(rows.sparkSession):
        schemas = rows.agg(*map(schema_of_variant_agg, values)).first()
    ddls = [
        re.sub("(`[^`]*`)|OBJECT<", lambda m: m[1] or "STRUCT<", schema)
        for schema in schemas
    ]
    return [_variant_to_string_type(DataType.fromDDL(ddl)) for ddl in ddls]


def _variant_to_string_type(dtype: DataType) -> DataType:
    if isinstance(dtype, StructType):
        return StructType(
            [
                StructField(field.name, _variant_to_string_type(field.dataType))
                for field in dtype
            ]
        )
    if isinstance(dtype, ArrayType):
        return ArrayType(_variant_to_string_type(dtype.elementType))
    if isinstance(dtype, FractionalType):
        return DoubleType()
    return StringType() if isinstance(dtype, VariantType) else dtype


def is_unknown(dtype: DataType) -> bool:
    """Return whether the type was inferred only from nulls or arrays with no non-null values."""
    return (
        is_unknown(dtype.elementType)
        if isinstance(dtype, ArrayType)
        else dtype == NullType()
    )


def to_storable_type(dtype: DataType) -> DataType:
    """Replace types that a table cannot store with ``StringType``.

    These are ``NullType``, empty structs, and structs with field names that differ only in case.
    """
    if isinstance(dtype, ArrayType):
        return ArrayType(to_storable_type(dtype.elementType))
    if not isinstance(dtype, StructType):
        return StringType() if dtype == NullType() else dtype
    if not dtype.names or len({name.lower() for name in dtype.names}) < len(dtype):
        return StringType()
    known = [field for field in dtype if not is_unknown(field.dataType)] or dtype.fields
    return StructType(
        [StructField(field.name, to_storable_type(field.dataType)) for field in known]
    )


def null_types_to_string(dtype: DataType) -> DataType:
    """Recursively replace ``NullType`` with ``StringType``."""
    if isinstance(dtype, StructType):
        return StructType(
            [StructField(f.name, null_types_to_string(f.dataType)) for f in dtype]
        )
    if isinstance(dtype, ArrayType):
        return ArrayType(null_types_to_string(dtype.elementType))
    return StringType() if dtype == NullType() else dtype


def widen_type(old: DataType, new: DataType) -> DataType:
    """Return the narrowest common type of ``old`` and ``new``."""
    if isinstance(old, StructType) and isinstance(new, StructType):
        fields = {field.name: field.dataType for field in old}
        fields |= {
            f.name: widen_type(fields.get(f.name, NullType()), f.dataType) for f in new
        }
        return StructType([StructField(*field) for field in fields.items()])
    if isinstance(old, ArrayType) and isinstance(new, ArrayType):
        return ArrayType(widen_type(old.elementType, new.elementType))
    if new in (old, NullType()) or old == NullType():
        return new if old == NullType() else old
    both_numeric = isinstance(old, NumericType) and isinstance(new, NumericType)
    return DoubleType() if both_numeric else StringType()


def cast_via_json(value: Column, dtype: DataType) -> Column:
    """Cast a value to ``dtype`` by serializing it to JSON and parsing it back."""
    wrapped = to_json(struct(value.alias("value")))
    return from_json(wrapped, StructType().add("value", dtype))["value"]
