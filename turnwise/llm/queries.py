"""Queries that run each operator with production settings on a full table in a data directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    col,
    concat_ws,
    lit,
    octet_length,
    sha2,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from turnwise.llm import documents
from turnwise.llm.chat_snapshots import render_maximal_conversations
from turnwise.llm.credentials import DETECTORS, STRONG_DETECTORS, find_secrets
from turnwise.llm.inputs import (
    CLEAN,
    load_sentencepiece_model,
    read_corpus_table,
    read_ratings,
    load_word_vocabulary,
)
from turnwise.llm.line_quality import fit_line_model, classify_lines
from turnwise.llm.merge_dropout import encode_with_dropout
from turnwise.llm.near_duplicates import near_duplicate_groups
from turnwise.llm.neighbours import nearest_neighbours
from turnwise.llm.ordinal_quality import fit_ordinal_model, grade_documents
from turnwise.llm.packing import pack_documents
from turnwise.llm.repeated_bytes import remove_repeated_bytes
from turnwise.llm.sentence_spans import remove_repeated_spans


def linked_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's credential spans, with counts and a digest of the strong matches.

    A strong detector's span covers its full match, so for an assignment it includes the name.
    """

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda secret: secret.kind.isin(*kinds))

    def to_span(secret: Column) -> Column:
        start = when(secret.kind.isin(strong_kinds), secret.match_start).otherwise(
            secret.start
        )
        rank = array_position(
            lit([detector.kind for detector in DETECTORS]), secret.kind
        )
        fields = {"start": start, "rank": rank, "end": secret.end, "kind": secret.kind}
        return struct(*(value.alias(name) for name, value in fields.items()))

    def format_spans(secrets: Column) -> Column:
        spans = sort_array(transform(secrets, to_span))
        formatted = transform(
            spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
        )
        return concat_ws(",", formatted)

    strong_kinds = [detector.kind for detector in STRONG_DETECTORS]
    linked = F.filter("secrets", lambda secret: secret.linked_to.isNotNull())
    return find_secrets(read_corpus_table(spark, data_dir, "documents")).select(
        "doc_id",
        *(
            size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in strong_kinds
        ),
        sha2(format_spans(filter_by_kind(*strong_kinds)), 256).alias("base_sha256"),
        format_spans(col("secrets")).alias("spans"),
        size(linked).cast("long").alias("n_linked"),
    )


def maximal_chats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render the conversations that are not contained in any other as training text."""
    return render_maximal_conversations(
        read_corpus_table(spark, data_dir, "conversations")
    )


def quality_grades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's expected grade and whether clean is likelier than junk or toxic."""
    docs = read_corpus_table(spark, data_dir, "documents")
    graded = grade_documents(
        docs, fit_ordinal_model(docs, read_ratings(spark, data_dir)), CLEAN
    )
    return graded.select("doc_id", "expected_grade", "tail_probability", "kept")


def line_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's rule counts, its share of content lines, and whether it is kept."""
    docs = read_corpus_table(spark, data_dir, "documents")
    labels = read_corpus_table(spark, data_dir, "labels")
    model = fit_line_model(docs, labels.select("doc_id", col("quality").alias("grade")))
    count_cols = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    boilerplate = size("boilerplate_spans").cast("long").alias("n_boilerplate_lines")
    classified = classify_lines(docs, model)
    return classified.select(
        "doc_id", *count_cols, "base_failed", "kept", "content_share", boilerplate
    )


def packing_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document chunk within packed sequences of 4096 tokens."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return pack_documents(docs, load_word_vocabulary(), with_ids=False)


def without_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text without the passages that occur earlier in the corpus."""
    return remove_repeated_spans(
        read_corpus_table(spark, data_dir, "documents")
    ).select(
        "doc_id",
        col("kept_text").alias("text"),
        "n_removed",
        size("removed_spans").cast("long").alias("n_spans"),
    )


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the ten nearest neighbours of each embedding whose id is a multiple of 100."""
    vectors = read_corpus_table(spark, data_dir, "embeddings")
    return nearest_neighbours(vectors, vectors.filter(col("vec_id") % 100 == 0))


def dropout_encodings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each document as SentencePiece ids with 10% merge dropout."""
    encoded = encode_with_dropout(
        read_corpus_table(spark, data_dir, "documents"), load_sentencepiece_model()
    )
    return encoded.select("doc_id", "ids", "n_tokens", "n_skipped", "lossless")


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group and whether it is the copy to keep."""
    return near_duplicate_groups(read_corpus_table(spark, data_dir, "documents"))


def repeated_byte_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's bytes in repeated 200-byte substrings and hash the remaining bytes."""
    return remove_repeated_bytes(
        read_corpus_table(spark, data_dir, "documents")
    ).select(
        "doc_id",
        octet_length(documents.text()).cast("long").alias("n_bytes"),
        "n_removed",
        size("removed_spans").cast("long").alias("n_spans"),
        sha2("kept_bytes", 256).alias("kept_sha256"),
    )
