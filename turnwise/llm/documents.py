"""Document keys, and helpers for joining per-document results back to the source rows.

The join key is the document id plus a hash of its text, so results match the correct text even
when ids are duplicated or null.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, struct, xxhash64

from turnwise.llm.batches import temp_column_name

KEY_COLUMNS = ("doc_id", "text_hash")


def doc_id() -> Column:
    """Return the ``doc_id`` column cast to long."""
    return col("doc_id").cast("long")


def text() -> Column:
    """Return the ``text`` column, with nulls replaced by an empty string."""
    return coalesce(col("text").cast("string"), lit(""))


def select_key_and_text(docs: DataFrame) -> DataFrame:
    """Select the ``KEY_COLUMNS`` and ``text`` of each row."""
    return docs.select(doc_id(), xxhash64(text()), text()).toDF(*KEY_COLUMNS, "text")


def attach(docs: DataFrame, results: DataFrame, how: str = "left") -> DataFrame:
    """Join the non-key columns of ``results`` onto ``docs``.

    ``results`` must be unique on ``KEY_COLUMNS``.
    """
    hash_col = temp_column_name()
    result_col = temp_column_name()
    join_condition = [
        doc_id().eqNullSafe(col(result_col).doc_id),
        col(hash_col) == col(result_col).text_hash,
    ]
    return (
        docs.withColumn(hash_col, xxhash64(text()))
        .join(results.select(struct("*").alias(result_col)), join_condition, how)
        .withColumns(
            {
                name: col(result_col)[name]
                for name in results.columns
                if name not in KEY_COLUMNS
            }
        )
        .drop(hash_col, result_col)
    )
