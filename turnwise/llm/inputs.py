"""Readers for the corpus tables and their tokenizer files."""

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from turnwise.llm.token_pieces import Vocabulary
from turnwise.sources.tables import table_path

TOXIC, JUNK, CLEAN = range(3)


def read_corpus_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read ``documents``, ``labels``, ``embeddings`` or ``conversations`` with all its columns."""
    return spark.read.parquet(table_path(data_dir, table))


def read_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read ``labels`` and combine its two flags into an ordinal ``grade``: toxic < junk < clean."""
    quality = when(col("quality") == 0, JUNK).when(col("quality") == 1, CLEAN)
    grade = when(col("toxic") == 1, TOXIC).otherwise(quality)
    return read_corpus_table(spark, data_dir, "labels").select(
        "doc_id", grade.alias("grade")
    )


def load_word_vocabulary(tokenizer_dir: str | None = None) -> Vocabulary:
    """Load the word-level BPE vocabulary from ``tokenizer_dir`` (default: ``$TOKENIZER_DIR``)."""
    return Vocabulary(
        str(_tokenizer_file("word_bpe_49k.json", tokenizer_dir)), end_id=1, by_word=True
    )


def load_sentencepiece_model(tokenizer_dir: str | None = None) -> bytes:
    """Load the SentencePiece model from ``tokenizer_dir`` (default: ``$TOKENIZER_DIR``)."""
    return _tokenizer_file("piece_bpe_32k.model", tokenizer_dir).read_bytes()


def _tokenizer_file(name: str, tokenizer_dir: str | None) -> Path:
    tokenizer_dir = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not tokenizer_dir:
        raise RuntimeError(f"set TOKENIZER_DIR to the folder that holds {name}")
    return Path(tokenizer_dir, name)
