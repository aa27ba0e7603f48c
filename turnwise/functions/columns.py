"""Helpers for building columns from column names and Python values."""

import json

from pyspark.sql import Column
from pyspark.sql.functions import col, from_json, lit
from pyspark.sql.types import DataType

ColumnOrName = Column | str


def as_column(column: ColumnOrName) -> Column:
    """Convert a column name to a Column, or return an existing Column unchanged."""
    return col(column) if isinstance(column, str) else column


def nested_literal(value: list | dict, data_type: DataType | str) -> Column:
    """Encode a nested value as one literal; ``lit`` would build an expression per element."""
    return from_json(lit(json.dumps(value)), data_type)
