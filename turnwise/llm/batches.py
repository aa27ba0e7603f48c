"""Helpers for running NumPy code over DataFrame rows in size-limited blocks of text."""

import uuid
from collections.abc import Callable, Iterator, Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from turnwise.llm.arrays import blocks
from turnwise.session import add_package_to_worker_path

BLOCK_BYTES = 1 << 19

Columns = Mapping[str, np.ndarray | pa.Array | list]


def temp_column_name() -> str:
    """Generate a unique name for a temporary column."""
    return f"_{uuid.uuid4().hex}"


def with_computed_columns(
    df: DataFrame, compute: Callable[..., Columns], fields: str, *inputs: Column
) -> DataFrame:
    """Add ``fields`` by applying ``compute`` to ``inputs`` as Arrow arrays, one result per row.

    The first input must be a string or list column. Its lengths determine the rows per block.
    """
    struct = StructType.fromDDL(fields)
    schema = to_arrow_schema(struct)

    def compute_in_blocks(*columns: pa.Array) -> pa.Array:
        outputs = [
            compute(*(col[block] for col in columns))
            for block in _block_slices(columns[0])
        ]
        return pa.concat_arrays(
            [_to_record_batch(out, schema).to_struct_array() for out in outputs]
        )

    add_package_to_worker_path(df.sparkSession)
    # Mark the UDF nondeterministic so the optimizer does not rerun it for a filter on its result.
    compute_udf = arrow_udf(compute_in_blocks, struct).asNondeterministic()
    temp_col = temp_column_name()
    new_columns = {name: F.col(temp_col)[name] for name in struct.names}
    return (
        df.withColumn(temp_col, compute_udf(*inputs))
        .withColumns(new_columns)
        .drop(temp_col)
    )


def flat_map_texts(
    df: DataFrame, expand: Callable[[pa.Array], tuple[np.ndarray, Columns]], fields: str
) -> DataFrame:
    """Expand each row into zero or more rows, replacing ``text`` with ``fields``.

    ``expand`` takes a block of texts and returns the source index of each output row, plus the
    new columns. All other columns are copied from the source row.
    """
    passthrough = df.drop("text").schema

    def expand_in_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            for block in _block_slices(batch["text"]):
                indices, cols = expand(batch["text"][block])
                yield {
                    name: batch[name][block].take(indices) for name in passthrough.names
                } | cols

    return map_batches(
        df, expand_in_blocks, StructType([*passthrough, *StructType.fromDDL(fields)])
    )


def map_batches(
    df: DataFrame,
    transform: Callable[[Iterator[pa.RecordBatch]], Iterator[Columns]],
    fields: StructType | str,
) -> DataFrame:
    """Apply ``transform`` to each partition's Arrow batches; it must yield columns by name."""
    struct = (
        StructType.fromDDL(fields) if isinstance(fields, str) else fields
    ).toNullable()
    schema = to_arrow_schema(struct)
    add_package_to_worker_path(df.sparkSession)
    return df.mapInArrow(
        lambda batches: (_to_record_batch(out, schema) for out in transform(batches)),
        struct,
    )


def _block_slices(column: pa.Array) -> Iterator[slice]:
    length_fn = (
        pc.list_value_length if pa.types.is_list(column.type) else pc.binary_length
    )
    return blocks(length_fn(column).fill_null(0).to_numpy(), BLOCK_BYTES)


def _to_record_batch(columns: Columns, schema: pa.Schema) -> pa.RecordBatch:
    return pa.RecordBatch.from_pydict(columns, schema)
