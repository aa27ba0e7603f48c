"""Tests for the Hamming join and near-duplicate grouping against an all-pairs reference."""

import random
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql.functions import lit

from tests.comparing import to_sorted_tuples
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_docs_df,
    numbered,
    random_paragraph,
    with_conflicting_columns,
    words,
)
from turnwise.llm import hamming
from turnwise.llm.hamming import HammingIndex
from turnwise.llm.near_duplicates import drop_near_duplicates, near_duplicate_groups
from turnwise.llm.workspace import Workspace


def reference_groups(texts: list) -> list[tuple]:
    word_lists = [(text or "").encode().lower().split() for text in texts]
    shingle_sets = [
        {tuple(tokens[i : i + 5]) for i in range(max(len(tokens) - 4, 1))} - {()}
        for tokens in word_lists
    ]
    labels = list(range(len(texts)))
    for (left_id, left), (right_id, right) in combinations(enumerate(shingle_sets), 2):
        n_shared = len(left & right)
        if n_shared and 100 * n_shared >= 75 * (len(left) + len(right) - n_shared):
            min_label, max_label = sorted((labels[left_id], labels[right_id]))
            labels = [min_label if label == max_label else label for label in labels]
    return [
        (doc_id, len(shingle_sets[doc_id]), label, doc_id == label)
        for doc_id, label in enumerate(labels)
    ]


@pytest.mark.parametrize("bits, errors", [(16, 1), (8, 2), (32, 0)])
def test_hamming_join_finds_exactly_the_pairs_within_radius(spark, bits, errors):
    index = HammingIndex(chunks=3, bits=bits, errors=errors, tile_rows=4)
    rng = np.random.default_rng(bits)
    symbols = rng.choice(
        [0, 1, 2 ** (bits - 1)], (150, index.symbols), p=[0.6, 0.2, 0.2]
    )
    rows = [
        (node, (signature,), node)
        for node, signature in enumerate(index.pack(symbols).tolist())
    ]
    items = spark.createDataFrame(
        rows, "node long, item struct<signature array<long>>, group long"
    )

    def accept_all(left, right):
        return lit(True)

    with Workspace(spark) as workspace:
        bucket_members = hamming.find_shared_buckets(workspace, items, index)
        actual = to_sorted_tuples(
            hamming.find_pivot_pairs(bucket_members, items, index, accept_all)
        )
        actual += to_sorted_tuples(
            hamming.find_cross_group_pairs(
                workspace, bucket_members, items, index, accept_all
            )
        )
    pairs = combinations(range(150), 2)
    expected = {
        (a, b) for a, b in pairs if (symbols[a] != symbols[b]).sum() <= index.radius
    }
    assert expected and set(actual) == expected


def test_groups_match_connected_components_of_similar_pairs(spark):
    rng = random.Random(19)
    texts = list(EDGE_CASE_TEXTS)
    for n_words, n_copies in [(30, 8), (100, 90), (100, 12), (400, 10)]:
        original = words(rng, n_words)
        for _ in range(n_copies):
            edited = list(original)
            for position in rng.sample(
                range(n_words), rng.randint(1, 2 + n_words // 40)
            ):
                edited[position] = rng.choice(["x", "y"])
            texts.append(" ".join(edited))
    chain_words = words(rng, 400)
    shared_prefix = words(rng, 60)
    threshold_words = words(rng, 45)
    texts += [" ".join(chain_words[start : start + 100]) for start in range(0, 300, 12)]
    texts += [
        " ".join(shared_prefix + words(rng, rng.randint(5, 30))) for _ in range(60)
    ]
    texts += [
        " ".join(threshold_words[:34]),
        " ".join(threshold_words[:44]),
        "One  TWO",
        "one\ntwo",
        "É",
        "é",
        "one",
    ]
    texts += [long_text := random_paragraph(rng, 9_000), long_text + " more"]
    rng.shuffle(texts)
    groups = near_duplicate_groups(
        numbered(spark, texts), index=HammingIndex(tile_rows=8)
    )
    assert to_sorted_tuples(groups) == reference_groups(texts)


def test_handles_edge_case_ids_conflicting_columns_and_empty_input(spark):
    text = random_paragraph(random.Random(20), 9)
    other_text = random_paragraph(random.Random(21), 9)
    rows = [
        (None, text),
        (2, text),
        (2, text),
        (2, other_text),
        (3, text + " x"),
        (4, None),
        (5, None),
    ]
    docs = with_conflicting_columns(
        make_docs_df(spark, rows), "kept", "digest", "leader"
    )
    groups = to_sorted_tuples(
        near_duplicate_groups(docs), "doc_id", "component_id", "kept"
    )
    assert groups[0] == (None, None, True)
    assert groups[1:] == [
        *[(2, 2, True)] * 3,
        (3, 2, False),
        (4, 4, True),
        (5, 5, True),
    ]
    deduped_df = drop_near_duplicates(docs)
    assert deduped_df.columns == docs.columns
    expected = [
        (None, text),
        *sorted([(2, text), (2, other_text)]),
        (4, None),
        (5, None),
    ]
    assert to_sorted_tuples(deduped_df, "doc_id", "text", "kept") == [
        (*row, "mine") for row in expected
    ]
    assert near_duplicate_groups(make_docs_df(spark, [])).collect() == []
