"""Test repeated byte sequence removal against a brute-force sliding-window count."""

import random
import re
from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.comparing import to_sorted_tuples
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_docs_df,
    numbered,
    random_paragraph,
    with_conflicting_columns,
)
from turnwise.llm import repeated_bytes
from turnwise.llm.prefix_free import PrefixFreeParser
from turnwise.llm.repeated_bytes import remove_repeated_bytes
from turnwise.llm.texts import Texts

RESULT_COLUMNS = ("doc_id", "kept_bytes", "removed_spans", "n_removed")


def reference_byte_removal(texts: list, window_size: int) -> list[tuple]:
    contents = [(text or "").encode() for text in texts]
    rows = []
    window_counts = Counter(
        c[i : i + window_size]
        for c in contents
        for i in range(len(c) - window_size + 1)
    )
    for doc_id, content in enumerate(contents):
        removal_mask = bytearray(len(content))
        for i in range(len(content) - window_size + 1):
            if window_counts[content[i : i + window_size]] > 1:
                removal_mask[i : i + window_size] = b"\1" * window_size
        kept_bytes = bytes(
            byte for byte, is_removed in zip(content, removal_mask) if not is_removed
        )
        rows.append(
            (
                doc_id,
                kept_bytes,
                [m.span() for m in re.finditer(b"\1+", removal_mask)],
                sum(removal_mask),
            )
        )
    return rows


@settings(deadline=None, database=None, derandomize=True)
@given(
    st.lists(st.binary(max_size=150) | st.just(b"ab" * 60), min_size=1),
    st.integers(2, 40),
)
def test_every_window_starts_in_one_phrase_and_contains_its_trigger(
    contents, window_size
):
    parser = PrefixFreeParser(window_size)
    sources, phrases = parser.parse(Texts(contents))
    window_ranges = zip(sources, phrases["start"], phrases["count"])
    windows = [
        (source, start + offset)
        for source, start, count in window_ranges
        for offset in range(count)
    ]
    assert windows == [
        (n, i) for n, c in enumerate(contents) for i in range(len(c) - window_size + 1)
    ]
    assert (phrases["lead"] + parser.trigger_length <= window_size).all()


@pytest.mark.parametrize("size, per_sort", [(5, 50_000), (16, 50_000), (24, 3)])
def test_matches_reference_with_small_alphabet_and_many_segments(
    spark, monkeypatch, size, per_sort
):
    monkeypatch.setattr(repeated_bytes, "SEGMENT_WINDOWS", 70)
    rng = random.Random(size)
    weights = [size**2 / 25, 1, 0.5, 0.2, 0.2]
    lengths = (rng.randint(0, 12 * size) for _ in range(60))
    texts = ["".join(rng.choices("\0a\néz", weights, k=length)) for length in lengths]
    result_df = remove_repeated_bytes(numbered(spark, texts), size, per_sort)
    assert to_sorted_tuples(result_df, *RESULT_COLUMNS) == reference_byte_removal(
        texts, size
    )


@pytest.mark.parametrize("per_sort", [50_000, 2])
def test_matches_reference_near_length_threshold(spark, per_sort):
    rng = random.Random(22)
    source = random_paragraph(rng, 30).encode("ascii", "ignore").decode()
    texts = [
        *EDGE_CASE_TEXTS,
        "a" * 200,
        "b" * 201,
        "xy" * 150_000,
        random_paragraph(rng, 900) + source[:700],
    ]
    for length in [*range(190, 212), 260, 400, 900]:
        start = rng.randrange(len(source) - length)
        texts.append(
            random_paragraph(rng, 2)
            + source[start : start + length]
            + random_paragraph(rng, length % 3)
        )
    for length in (199, 200):
        digits = "".join(rng.choices("0123456789", k=length))
        texts += [f"<{digits}>", f"[{digits}]"]
    result_df = remove_repeated_bytes(
        numbered(spark, texts), contexts_per_sort=per_sort
    )
    assert to_sorted_tuples(result_df, *RESULT_COLUMNS) == reference_byte_removal(
        texts, 200
    )


def test_handles_null_and_duplicate_ids_column_conflicts_and_empty_input(spark):
    duplicate, shared, unique = (
        random_paragraph(random.Random(seed), 5) for seed in range(3)
    )
    rows = [
        (1, duplicate),
        (1, duplicate),
        (1, unique),
        (None, shared + "!"),
        (None, shared + "?"),
    ]
    docs_df = with_conflicting_columns(
        make_docs_df(spark, rows), "n_removed", "offset", "trigger"
    )
    expected = [(None, b"!"), (None, b"?"), (1, b""), (1, b""), (1, unique.encode())]
    actual = to_sorted_tuples(
        remove_repeated_bytes(docs_df), "doc_id", "kept_bytes", "offset"
    )
    assert actual == [(*row, "mine") for row in expected]
    assert remove_repeated_bytes(make_docs_df(spark, [])).collect() == []
