"""Tests for the corpus pipeline stages. The low-quality text, toxic text and secret token are synthetic."""

import random
from collections import Counter

import pytest
from pyspark.sql.functions import length

import corpus_pipeline
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_docs_df,
    numbered,
    random_paragraph,
    with_conflicting_columns,
)
from tests.llm.test_packing import reference_pieces
from turnwise.storage.scratch import materialize

TOKEN = "0123456789abcdef" * 2


def write_labels(spark, data_dir, rows):
    labels_df = spark.createDataFrame(rows, "doc_id long, quality int, toxic int")
    labels_df.write.parquet(f"{data_dir}/labels.parquet")


def test_pipeline_applies_all_stages(spark, tmp_path):
    rng = random.Random(23)
    clean = [random_paragraph(rng, 8) for _ in range(40)]
    low_quality = [
        random_paragraph(rng, 8).upper().replace(" ", "!! ") for _ in range(21)
    ]
    toxic = [f"{random_paragraph(rng, 8)} You dolt, you dolt." for _ in range(21)]
    passage, prefix, suffix, secret_context = (
        random_paragraph(rng, 6) for _ in range(4)
    )
    injected = [
        f"{prefix} {passage}",
        f"{passage} {suffix}",
        f"{secret_context} token={TOKEN}",
    ]
    texts = [
        *clean,
        *injected,
        clean[0],
        clean[1] + " Indeed.",
        passage,
        *low_quality,
        *toxic,
    ]
    docs_df = numbered(spark, texts).withColumn("n_chars", length("text").cast("long"))
    docs_df.write.parquet(f"{tmp_path}/documents.parquet")
    labelled = [*clean, *low_quality[1:], *toxic[1:]]
    labels = [
        (texts.index(text), int(text not in low_quality), int(text in toxic))
        for text in labelled
    ]
    write_labels(spark, tmp_path, labels)

    expected = [*clean, injected[0], suffix, f"{secret_context} token=[REDACTED]"]
    pieces = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert Counter(piece[:5] for piece in pieces) == reference_pieces(
        list(enumerate(expected)), 4096
    )


@pytest.mark.parametrize("filled", [True, False])
def test_stages_preserve_edge_case_rows_and_extra_columns(spark, tmp_path, filled):
    write_labels(spark, tmp_path, [(None, 1, 0), (1, None, None)])
    secret_row = (None, f"é {TOKEN}")
    long_row = (99, random_paragraph(random.Random(24), 9_000))
    rows = (
        [*enumerate(EDGE_CASE_TEXTS), long_row, secret_row, secret_row]
        if filled
        else []
    )
    docs_df = make_docs_df(spark, rows).withColumn(
        "n_chars", length("text").cast("long")
    )
    docs_df = original_df = with_conflicting_columns(
        docs_df, "kept", "secrets", "n_removed", "kept_text", "passing_3"
    )
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs_df = materialize(stage(spark, docs_df, str(tmp_path)))
        assert docs_df.dtypes == original_df.dtypes
    expected = (
        [*enumerate(EDGE_CASE_TEXTS), long_row, (None, "é [REDACTED]")]
        if filled
        else []
    )
    result = docs_df.collect()
    assert Counter(row[:2] for row in result) == Counter(expected)
    assert all(set(row[3:]) == {"mine"} for row in result)
    assert all(row.n_chars == len(row.text) for row in result if row.text is not None)
    packed_df = corpus_pipeline.STAGES[-1][1](spark, docs_df, str(tmp_path))
    assert packed_df.filter("piece = 0").count() == len(expected)
