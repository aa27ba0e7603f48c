"""Tests for the ordinal quality model. The junk and toxic texts are synthetic."""

import random

import numpy as np
import pytest
from pyspark.sql.functions import avg, col

from tests.comparing import to_sorted_tuples
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_docs_df,
    numbered,
    random_paragraph,
    with_conflicting_columns,
)
from turnwise.llm.inputs import CLEAN, JUNK, TOXIC, read_corpus_table, read_ratings
from turnwise.llm.ordinal_quality import fit_ordinal_model, grade_documents


def ratings(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, grade int")


def make_graded_text(rng, grade):
    text = random_paragraph(rng, 5)
    return {1: f"{text} you dolt", 3: text.upper().replace(" ", "!! "), 5: text}[grade]


@pytest.fixture(scope="module")
def model(spark):
    rng, grades = random.Random(3), [1, 3, 5, 5] * 50
    edge_case_ratings = [(0, 5), (None, 1), (7, None), (9_999, 2)]
    docs = numbered(spark, [make_graded_text(rng, grade) for grade in grades])
    ratings_df = ratings(spark, [*enumerate(grades), *edge_case_ratings])
    return fit_ordinal_model(with_conflicting_columns(docs, "grade"), ratings_df)


def test_predicts_grades_and_monotonic_tail_probabilities_for_unseen_texts(
    spark, model
):
    assert model.grades.tolist() == [1, 3, 5] and np.diff(model.thresholds) > 0
    rng = random.Random(4)
    docs = numbered(spark, [make_graded_text(rng, grade) for grade in (1, 3, 5)])
    lenient, strict = (
        collect_by_id(grade_documents(docs, model, min_grade)) for min_grade in (2, 5)
    )
    assert [round(strict[doc_id].expected_grade) for doc_id in range(3)] == [1, 3, 5]
    assert [(lenient[doc_id].kept, strict[doc_id].kept) for doc_id in range(3)] == [
        (0, 0),
        (1, 0),
        (1, 1),
    ]
    assert all(
        lenient[doc_id].tail_probability > strict[doc_id].tail_probability
        for doc_id in range(3)
    )


def test_classifies_held_out_documents(spark, large_dir):
    docs = read_corpus_table(spark, large_dir, "documents")
    ratings_df = read_ratings(spark, large_dir)
    model = fit_ordinal_model(docs, ratings_df.filter("doc_id % 4 > 0"))
    held_out_df = grade_documents(
        docs.join(ratings_df.filter("doc_id % 4 = 0"), "doc_id"), model, CLEAN
    )
    keep_rates = dict(
        held_out_df.groupBy("grade").agg(avg(col("kept").cast("int"))).collect()
    )
    assert (
        keep_rates[CLEAN] > 0.99
        and keep_rates[JUNK] < 0.02
        and keep_rates[TOXIC] < 0.05
    )


def test_handles_edge_case_rows_conflicting_columns_and_empty_input(spark, model):
    long_text = random_paragraph(random.Random(5), 20_000)
    docs = with_conflicting_columns(
        make_docs_df(
            spark, [(None, text) for text in [*EDGE_CASE_TEXTS, long_text, long_text]]
        ),
        "kept",
    )
    rows = grade_documents(docs, model, 5).collect()
    probabilities = {row.text: row.tail_probability for row in rows}
    assert len(rows) == len(EDGE_CASE_TEXTS) + 2 and {row.start for row in rows} == {
        "mine"
    }
    assert probabilities[None] == probabilities[""] and all(
        0 <= p <= 1 for p in probabilities.values()
    )
    assert [row.kept for row in rows if row.text == long_text] == [True, True]
    assert (
        grade_documents(numbered(spark, [""]), model, 5, probabilities[""]).first().kept
    )
    assert grade_documents(make_docs_df(spark, []), model, 5).collect() == []


@pytest.mark.parametrize(
    "rated, expected",
    [([], (None, True)), ([(0, 1)], (1.0, False)), ([(1, 1), (2, 3)], (2.0, True))],
)
def test_handles_insufficient_training_data(spark, rated, expected):
    docs = numbered(spark, ["some text", None, ""])
    graded_df = grade_documents(
        docs, fit_ordinal_model(docs, ratings(spark, rated)), 2, 0.4
    )
    assert to_sorted_tuples(graded_df, "expected_grade", "kept") == [expected] * 3
