"""Remove byte ranges from documents."""

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from turnwise.llm import documents
from turnwise.llm.batches import Columns, temp_column_name, with_computed_columns

REMOVAL_FIELDS = "kept_bytes binary, removed_spans array<struct<start: int, end: int>>, n_removed long"


def remove_byte_ranges(docs: DataFrame, removals: DataFrame) -> DataFrame:
    """Add ``kept_bytes``, the merged ``removed_spans``, and ``n_removed``, all in UTF-8 bytes.

    ``removals`` holds the document key and the ``ranges`` to remove, as ``start`` and ``end``
    offsets sorted by ``start``. Ranges may be adjacent or overlap. Documents with no matching row
    keep their full text.
    """
    ranges_col = temp_column_name()
    joined = documents.attach(docs, removals.withColumnRenamed("ranges", ranges_col))
    text_bytes = documents.text().cast("binary")
    return with_computed_columns(
        joined, cut_block, REMOVAL_FIELDS, text_bytes, col(ranges_col)
    ).drop(ranges_col)


def cut_block(texts: pa.Array, ranges: pa.Array) -> Columns:
    """Compute ``REMOVAL_FIELDS`` for a batch of binary texts, given each text's byte ranges."""
    spans = [_merged(text_ranges or []) for text_ranges in ranges.to_pylist()]
    return {
        "kept_bytes": list(map(_remove_spans, texts.to_pylist(), spans)),
        "removed_spans": spans,
        "n_removed": [
            sum(end - start for start, end in text_spans) for text_spans in spans
        ],
    }


def _merged(ranges: list[dict]) -> list[tuple[int, int]]:
    spans = []
    for byte_range in ranges:
        if spans and byte_range["start"] <= spans[-1][1]:
            spans[-1] = spans[-1][0], max(spans[-1][1], byte_range["end"])
        else:
            spans.append((byte_range["start"], byte_range["end"]))
    return spans


def _remove_spans(text: bytes, spans: list[tuple[int, int]]) -> bytes:
    offsets = [0, *(offset for span in spans for offset in span), len(text)]
    return b"".join(text[start:end] for start, end in zip(offsets[::2], offsets[1::2]))
