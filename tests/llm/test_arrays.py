"""Tests for the array and text helpers against plain Python equivalents."""

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from turnwise.llm.arrays import blocks, lengths_to_bounds, duplicate_mask, segment_sums
from turnwise.llm.fitting import minimize
from turnwise.llm.texts import Texts

property_test_settings = settings(deadline=None, database=None, derandomize=True)


@property_test_settings
@given(st.lists(st.lists(st.integers(0, 9), max_size=4)))
def test_segment_sums_and_duplicate_mask(segments):
    flat = [value for segment in segments for value in segment]
    bounds = lengths_to_bounds(np.array([len(segment) for segment in segments], int))
    assert segment_sums(np.array(flat, int), bounds).tolist() == list(
        map(sum, segments)
    )
    assert duplicate_mask(np.array(flat, int)).tolist() == [
        flat.count(value) > 1 for value in flat
    ]


def test_blocks_respect_size_limit_without_splitting_items():
    actual = [
        (block.start, block.stop) for block in blocks(np.array([2, 3, 9, 0, 5, 1]), 5)
    ]
    assert actual == [(0, 2), (2, 3), (3, 5), (5, 6)]


@property_test_settings
@given(st.lists(st.none() | st.text("aaaaaaaé\0\xa0 \n\v", max_size=90), min_size=1))
def test_word_and_line_hashes_match_only_for_equal_content(column):
    texts = Texts.of(pa.array(column, pa.string()))
    encoded_texts = [(text or "").encode() for text in column]
    lines = [
        [line for line in text.split(b"\n") if line.split()] for text in encoded_texts
    ]
    for spans, expected in [
        (texts.words, [text.split() for text in encoded_texts]),
        (texts.lines, lines),
    ]:
        flat = [item for items in expected for item in items]
        assert spans.counts.tolist() == list(map(len, expected))
        assert [
            texts.raw[start:end] for start, end in zip(spans.starts, spans.ends)
        ] == flat
        hashes = texts.hashes(spans).tolist()
        assert len(set(hashes)) == len(set(flat)) == len(set(zip(hashes, flat)))


def test_minimize_converges_on_ill_conditioned_quadratic():
    scales = np.array([1.0, 30.0, 900.0])
    optimum = np.array([3.0, -2.0, 0.5])

    def loss_and_gradient(params):
        return scales @ (params - optimum) ** 2, 2 * scales * (params - optimum)

    actual = minimize(loss_and_gradient, np.zeros(3), 99)
    assert np.allclose(actual, optimum, atol=1e-4)
