"""Pipeline that turns raw documents into packed training sequences.

Each stage consumes the full output of the previous stage. All but the last return the columns of
``documents``, with ``n_chars`` updated whenever the text changes.

    spark-submit corpus_pipeline.py INPUT_DIR NEW_OUTPUT_DIR
"""

from argparse import ArgumentParser

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, length, size, when

from turnwise.llm.credentials import find_secrets, redacted
from turnwise.llm.inputs import (
    CLEAN,
    read_corpus_table,
    read_ratings,
    load_word_vocabulary,
)
from turnwise.llm.near_duplicates import drop_near_duplicates
from turnwise.llm.ordinal_quality import fit_ordinal_model, grade_documents
from turnwise.llm.packing import pack_documents
from turnwise.llm.sentence_spans import remove_repeated_spans
from turnwise.session import build_session
from turnwise.storage.scratch import materialize


def keep_clean_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents classified as junk or toxic by a model trained on the ``labels`` table.

    Nothing is dropped if there are no labels. Only the text is scored; null is treated as empty.
    """
    model = fit_ordinal_model(docs, read_ratings(spark, sf_dir))
    return _restore_columns(
        grade_documents(_alias_passthrough_columns(docs), model, CLEAN).filter("kept"),
        docs,
    )


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop exact duplicates, near duplicates and repeated rows, keeping each group's smallest id.

    Rows with a null id or no words only count as duplicates of rows with the same id and text.
    """
    return drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove repeated passages after their first occurrence and drop documents left with no words.

    Duplicate rows are not deduplicated against each other. Null and empty texts are unchanged.
    """
    is_unchanged = col("n_removed") == 0
    deduped_df = remove_repeated_spans(_alias_passthrough_columns(docs)).filter(
        is_unchanged | col("kept_text").rlike(r"\S")
    )
    return _restore_columns(
        _update_text(deduped_df, ~is_unchanged, col("kept_text")), docs
    )


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace detected credentials with a marker. No rows are dropped and null texts stay null."""
    secrets = col("secrets")
    scanned_df = find_secrets(_alias_passthrough_columns(docs))
    redacted_df = _update_text(
        scanned_df, size(secrets) > 0, redacted(col("text"), secrets)
    )
    return _restore_columns(redacted_df, docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its token ids and position in a 4096-token sequence.

    Every row is packed. A null or empty text is encoded as just the end token.
    """
    return pack_documents(docs, load_word_vocabulary())


STAGES = [
    ("quality_classifier", keep_clean_documents),
    ("near_dedup", keep_one_of_each_group),
    ("substring_dedup", cut_repeated_passages),
    ("secret_scan", redact_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents`` in ``sf_dir``, materializing to Parquet between stages."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for _, stage in STAGES[:-1]:
        docs = materialize(stage(spark, docs, sf_dir))
    return STAGES[-1][1](spark, docs, sf_dir)


def _alias_passthrough_columns(docs: DataFrame) -> DataFrame:
    """Alias passthrough columns so that operator output columns cannot overwrite them."""
    input_columns = ("doc_id", "text", "n_chars")
    return docs.toDF(
        *(
            name if name in input_columns else f"passing_{i}"
            for i, name in enumerate(docs.columns)
        )
    )


def _restore_columns(df: DataFrame, docs: DataFrame) -> DataFrame:
    """Undo ``_alias_passthrough_columns(docs)`` on ``df``, keeping only the columns of ``docs``."""
    return df.select(*_alias_passthrough_columns(docs).columns).toDF(*docs.columns)


def _update_text(df: DataFrame, condition: Column, new_text: Column) -> DataFrame:
    """Update ``text``, and ``n_chars`` if present, in the rows matching ``condition``."""
    df = df.withColumn("text", when(condition, new_text).otherwise(col("text")))
    if "n_chars" not in df.columns:
        return df
    return df.withColumn(
        "n_chars", when(condition, length("text")).otherwise(col("n_chars"))
    )


def main() -> None:
    """Run the pipeline from the command line."""
    parser = ArgumentParser(
        description="Turn raw documents into packed training sequences."
    )
    parser.add_argument("data", help="folder with documents.parquet and labels.parquet")
    parser.add_argument("output", help="new folder for the packed pieces")
    args = parser.parse_args()
    run(build_session(), args.data).write.parquet(args.output)


if __name__ == "__main__":
    main()
