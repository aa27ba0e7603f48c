"""Tests for sentence- and word-level span deduplication. All text is synthetic."""

import random

from tests.comparing import to_sorted_tuples
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_docs_df,
    numbered,
    random_paragraph,
    random_sentence,
    with_conflicting_columns,
    words,
)
from turnwise.llm.sentence_spans import remove_repeated_spans


def test_sentence_span_deduplication_matches_reference(spark):
    rng = random.Random(14)
    sentence_pool = [random_sentence(rng, size) for size in (1, 1, 2, 4, 7, 9, 13, 26)]
    corpus = [
        rng.choices(sentence_pool, [9] * 6 + [5, 1], k=rng.randint(1, 14))
        for _ in range(150)
    ]
    seen, expected = set(), []
    for sentences in corpus:
        removed_indices = set()
        for start in range(len(sentences)):
            for end in range(start + 1, len(sentences) + 1):
                span = " ".join(sentences[start:end])
                if len(span.split()) >= (20 if end - start >= 3 else 25):
                    removed_indices.update(range(start, end) if span in seen else ())
                    seen.add(span)
        expected.append(
            " ".join(
                sentence
                for i, sentence in enumerate(sentences)
                if i not in removed_indices
            )
        )
    rows = collect_by_id(
        remove_repeated_spans(numbered(spark, list(map(" ".join, corpus))))
    )
    assert [rows[doc_id].kept_text.strip() for doc_id in range(len(corpus))] == expected


def test_keeps_first_occurrence_and_ignores_whitespace_differences(spark):
    rng = random.Random(15)
    passage = random_paragraph(rng, 5)
    prefix = random_paragraph(rng, 15_000)
    suffix = random_paragraph(rng, 2)
    second_text = f'{prefix} He said "no."\n{passage.replace(" ", "  ")} {suffix}'
    rows = collect_by_id(
        remove_repeated_spans(numbered(spark, [f"A heading\n{passage}", second_text]))
    )
    assert rows[0].removed_spans == [] and rows[0].kept_text == rows[0].text
    assert rows[1].kept_text == f'{prefix} He said "no."\n{suffix}'
    ((start, end),) = rows[1].removed_spans
    assert second_text.encode()[start:end].decode().split() == passage.split()
    assert rows[1].n_removed == end - start


def test_handles_edge_case_rows_column_conflicts_and_empty_input(spark):
    passage = random_paragraph(random.Random(16), 4)
    rows = [
        (None, passage),
        (3, passage),
        (3, passage),
        (4, passage),
        (4, "Other text."),
    ]
    docs_df = with_conflicting_columns(
        make_docs_df(spark, rows + [(9, text) for text in EDGE_CASE_TEXTS]),
        "n_removed",
        "high",
    )
    result_df = remove_repeated_spans(docs_df)
    expected = [(None, ""), (3, passage), (3, passage), (4, ""), (4, "Other text.")]
    expected += sorted((9, text or "") for text in EDGE_CASE_TEXTS)
    assert to_sorted_tuples(result_df, "doc_id", "kept_text", "ranges") == [
        (*row, "mine") for row in expected
    ]
    assert remove_repeated_spans(make_docs_df(spark, [])).collect() == []
    assert to_sorted_tuples(
        remove_repeated_spans(numbered(spark, [None])), "kept_text"
    ) == [("",)]


def test_deduplicates_passage_across_documents_with_same_id(spark):
    rng = random.Random(31)
    passage = random_paragraph(rng, 6)
    for shared_id in (7, None):
        rows = [(shared_id, f"{random_paragraph(rng, 4)} {passage}") for _ in range(5)]
        result = remove_repeated_spans(make_docs_df(spark, rows)).collect()
        assert sum(passage in row.kept_text for row in result) == 1


def test_deduplicates_common_passage_across_many_blocks(spark):
    rng = random.Random(32)
    passage = random_paragraph(rng, 6)
    prefixes = [random_paragraph(rng, 60) + " " for _ in range(600)]
    rows = [(doc_id, prefix + passage) for doc_id, prefix in enumerate(prefixes)]
    rows += [(600, None), (601, rows[5][1])]
    result = (
        remove_repeated_spans(make_docs_df(spark, rows)).orderBy("doc_id").collect()
    )
    assert [row.kept_text for row in result] == [rows[0][1], *prefixes[1:], "", ""]


def test_removes_mid_sentence_duplicates_longer_than_fifty_words(spark):
    rng = random.Random(33)
    long, short = (
        f"{random_sentence(rng, 18)} {random_sentence(rng, 15)} {random_sentence(rng, n)}"
        for n in (18, 17)
    )
    long, short = long.rstrip("."), short.rstrip(".")
    texts = [f"First {long} and {short} once.", f"Then {long} or {short} twice.", long]
    rows = collect_by_id(remove_repeated_spans(numbered(spark, texts)))
    assert [rows[doc_id].kept_text for doc_id in range(3)] == [
        texts[0],
        f"Then or {short} twice.",
        "",
    ]
    assert rows[1].removed_spans == [(5, 6 + len(long.encode()))]


def test_removes_adjacent_sentence_fragments_longer_than_one_word(spark):
    passage = random_paragraph(random.Random(34), 8)
    texts = [
        f"We went back home. {passage} The next day it rained.",
        f"They came back home. {passage} The next week it snowed.",
        f"Nobody was home. {passage} The door was shut.",
    ]
    rows = collect_by_id(remove_repeated_spans(numbered(spark, texts)))
    expected = [
        texts[0],
        "They came week it snowed.",
        "Nobody was home. The door was shut.",
    ]
    assert [rows[doc_id].kept_text for doc_id in range(3)] == expected


def test_word_window_deduplication_matches_reference(spark):
    rng = random.Random(35)
    source_pool = [words(rng, 200), words(rng, 200), words(rng, 7) * 30, ["ha"] * 200]
    seen, texts, expected = set(), [], []
    for number in range(200):
        doc_words = [f"text{number}"]
        for source in rng.choices(source_pool, k=rng.randint(1, 3)):
            start = rng.randrange(len(source) // 2)
            doc_words += source[start : start + rng.randint(40, 110)] + words(
                rng, rng.randint(0, 2)
            )
        source_pool.append(doc_words[1:] + words(rng, 60))
        removed_indices = set()
        for start in range(len(doc_words) - 50):
            window = tuple(doc_words[start : start + 51])
            removed_indices.update(range(start, start + 51) if window in seen else ())
            seen.add(window)
        texts.append(" ".join(doc_words))
        expected.append(
            [word for i, word in enumerate(doc_words) if i not in removed_indices]
        )
    rows = collect_by_id(remove_repeated_spans(numbered(spark, texts)))
    assert [rows[doc_id].kept_text.split() for doc_id in range(len(texts))] == expected
