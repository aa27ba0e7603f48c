"""Helpers for building small test corpora. All text is synthetic."""

import random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

SYLLABLES = "ka lo mi ner tu sa ré vo dan ül pe zo ri ña hu be".split()
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n",
    "one",
    "é😀 \x00 ▁ x y",
    "a\nb\n\na\n",
    "\ufeffx " * 9,
]


def words(rng: random.Random, n_words: int) -> list[str]:
    return [
        "".join(rng.choices(SYLLABLES, k=rng.randint(2, 4))) for _ in range(n_words)
    ]


def random_sentence(rng: random.Random, n_words: int = 9) -> str:
    return " ".join(words(rng, n_words)).capitalize() + "."


def random_paragraph(rng: random.Random, n_sentences: int) -> str:
    return " ".join(
        random_sentence(rng, rng.randint(7, 14)) for _ in range(n_sentences)
    )


def make_docs_df(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Build a documents DataFrame from ``(doc_id, text)`` tuples."""
    return spark.createDataFrame(rows, "doc_id long, text string").coalesce(3)


def numbered(spark: SparkSession, texts: list) -> DataFrame:
    return make_docs_df(spark, list(enumerate(texts)))


def with_conflicting_columns(df: DataFrame, *extra_names: str) -> DataFrame:
    """Add columns that collide with intermediate or output names, plus one that needs escaping."""
    default_names = (
        "text_hash",
        "start",
        "end",
        "count",
        "key",
        "node",
        "ranges",
        "a.b `c`",
    )
    return df.withColumns(
        {name: lit("mine") for name in (*default_names, *extra_names)}
    )


def collect_by_id(df: DataFrame) -> dict:
    return {row.doc_id: row for row in df.collect()}
