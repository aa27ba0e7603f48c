"""Tests for line classification and count-based quality rules. Junk and footers are synthetic."""

import random
import re
from collections import Counter
from itertools import pairwise, product

import numpy as np
import pytest

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_docs_df,
    numbered,
    random_paragraph,
    with_conflicting_columns,
    words,
)
from turnwise.llm.chain_crf import ChainCrf, fit_chain_crf
from turnwise.llm.line_quality import fit_line_model, classify_lines

FOOTER = "All rights reserved."
COUNT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def plain_counts(text: str | None) -> tuple:
    tokens = re.findall(r"[^\x20\x09-\x0D]+", text := text or "")
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    trigrams = list(zip(tokens, tokens[1:], tokens[2:]))
    trigram_counts = Counter(trigrams)
    repeat_starts = [
        i for i, trigram in enumerate(trigrams) if trigram_counts[trigram] > 1
    ]
    n_repeat_words = len(
        {start + offset for start in repeat_starts for offset in range(3)}
    )
    base_failed = len(tokens) < 50 or 100 * n_repeat_words > 50 * len(tokens)
    n_symbols = len(re.findall("[#*$%&|<>]", text))
    return (
        len(tokens),
        sum(map(len, tokens)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        base_failed,
    )


def menu(rng, n_words=20):
    return " | ".join(words(rng, n_words))


def score(model, features, labels):
    emission_score = model.weights[features].sum(axis=1) @ np.array(labels)
    return emission_score + sum(model.transitions[pair] for pair in pairwise(labels))


@pytest.fixture(scope="module")
def copied():
    return "\n".join(random_paragraph(random.Random(seed), 4) for seed in (7, 8))


@pytest.fixture(scope="module")
def model(spark, copied):
    rng = random.Random(6)
    texts = [
        f"{random_paragraph(rng, 3)}\n{random_paragraph(rng, 4)}"
        + f"\n{FOOTER}" * (n % 2)
        for n in range(60)
    ]
    texts += [copied] * 40 + [f"{menu(rng)}\n{menu(rng)}" for _ in range(20)]
    grades = [(doc_id, int("|" not in text)) for doc_id, text in enumerate(texts)]
    ratings_df = spark.createDataFrame(grades, "doc_id long, grade int")
    return fit_line_model(
        with_conflicting_columns(numbered(spark, texts), "line", "grade"), ratings_df
    )


def test_viterbi_matches_brute_force():
    rng = np.random.default_rng(0)
    for length in range(1, 9):
        model = ChainCrf(rng.normal(size=9), rng.normal(size=(2, 2)) * 2)
        features = rng.integers(9, size=(length, 2))
        best_path = max(
            product((0, 1), repeat=length),
            key=lambda path: score(model, features, path),
        )
        decoded = model.decode(
            np.vstack([features] * 2), np.array([0, length, length, 2 * length])
        )
        assert decoded.tolist() == list(best_path * 2)


def test_crf_fit_maximizes_penalized_likelihood():
    rng = np.random.default_rng(1)
    features = rng.integers(5, size=(20, 2))
    labels = rng.integers(2, size=20)
    bounds = np.array([0, 1, 6, 12, 20])

    def objective(params):
        model = ChainCrf(params[4:], params[:4].reshape(2, 2))
        total = -(params @ params) / 2
        for start, end in pairwise(bounds):
            seq_features = features[start:end]
            path_scores = [
                score(model, seq_features, path)
                for path in product((0, 1), repeat=end - start)
            ]
            total += score(
                model, seq_features, labels[start:end].tolist()
            ) - np.logaddexp.reduce(path_scores)
        return total

    fitted = fit_chain_crf(features, labels, bounds, 5)
    optimum = np.append(fitted.transitions, fitted.weights)
    assert all(
        objective(optimum + noise) < objective(optimum)
        for noise in rng.normal(0, 0.03, (30, 9))
    )


def test_counts_match_python_reference(spark, model):
    rng = random.Random(9)
    fragments = [
        "a",
        "A",
        "é#",
        "<b>",
        "😀",
        "x" * 30,
        " ",
        " ",
        "\n",
        "\r\n",
        "\v",
        "\xa0",
        "\x1f",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randint(0, 400))) for _ in range(200)]
    texts += [
        *EDGE_CASE_TEXTS,
        "a a a a",
        "ab\n" * 200_000,
        random_paragraph(rng, 20_000),
    ]
    rows_by_id = collect_by_id(
        classify_lines(numbered(spark, texts), model).select("doc_id", *COUNT_COLUMNS)
    )
    assert [rows_by_id[doc_id][1:] for doc_id in range(len(texts))] == list(
        map(plain_counts, texts)
    )


def test_filters_documents_by_content_share(spark, model, copied):
    rng = random.Random(10)
    article = f"{random_paragraph(rng, 4)}\n\n{random_paragraph(rng, 4)}\n{FOOTER}"
    mostly_menus = "\n".join([random_paragraph(rng, 3), *(menu(rng) for _ in range(4))])
    texts = [article, mostly_menus, random_paragraph(rng, 3), copied]
    rows_by_id = collect_by_id(classify_lines(numbered(spark, texts), model))
    assert [
        article.encode()[start:end].decode()
        for start, end in rows_by_id[0].boilerplate_spans
    ] == [FOOTER]
    actual = [
        (rows_by_id[doc_id].base_failed, rows_by_id[doc_id].kept) for doc_id in range(4)
    ]
    assert actual == [(False, True), (False, False), (True, False), (False, True)]


def test_handles_edge_case_rows_conflicting_columns_and_empty_input(spark):
    empty_ratings_df = spark.createDataFrame([], "doc_id long, grade int")
    untrained_model = fit_line_model(make_docs_df(spark, []), empty_ratings_df)
    text = menu(random.Random(11), 60)
    docs = with_conflicting_columns(
        make_docs_df(spark, [(None, text), (None, text), (1, None)]), "kept", "n_words"
    )
    rows = sorted(
        classify_lines(docs, untrained_model)
        .select("content_share", "kept", "start")
        .collect()
    )
    assert rows == [(0, False, "mine"), (1, True, "mine"), (1, True, "mine")]
    assert classify_lines(make_docs_df(spark, []), untrained_model).collect() == []
