"""Deduplicate passages with sliding windows of sentences and words, keeping first occurrences."""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_agg, col, first

from turnwise.llm import documents
from turnwise.llm.arrays import run_bounds, to_list_array
from turnwise.llm.batches import (
    Columns,
    flat_map_texts,
    temp_column_name,
    with_computed_columns,
)
from turnwise.llm.cutting import REMOVAL_FIELDS, cut_block
from turnwise.llm.first_windows import (
    find_first_occurrences,
    find_first_windows,
    hash_word_ranges,
    find_repeated_windows,
)
from turnwise.llm.texts import Texts
from turnwise.llm.workspace import Workspace
from turnwise.storage.scratch import materialize

# A sentence ends at a line break or a word-final terminator, optionally followed by a closing mark.
_SENTENCE_TERMINATORS = list(b".!?")
_CLOSING_PUNCTUATION = list(b"\"')]")


@dataclass(frozen=True)
class SpanRule:
    """Length thresholds at which a repeated span counts as a duplicate rather than a coincidence.

    A span needs ``sentences`` sentences totalling ``min_words`` words, which excludes
    "Yes. No. Why?". With ``ample_words`` words, fewer sentences suffice. With ``passage_words``
    words, it need not align with sentence boundaries.
    """

    sentences: int = 3
    min_words: int = 20
    ample_words: int = 25
    passage_words: int = 51

    def shortest_runs(self, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the shortest qualifying runs that start or end at each sentence.

        Together they cover every longer run without extending beyond it. ``bounds`` holds the
        index of each sentence's first word, and a run is a range of sentences.
        """
        indices = np.arange(len(bounds))
        ends = self._reach(bounds)
        starts = indices[-1] - self._reach(bounds[-1] - bounds[::-1])[::-1]
        forward = ends < len(bounds)
        backward = (starts >= 0) & (ends[np.maximum(starts, 0)] != indices)
        run_starts = np.append(indices[forward], starts[backward])
        return run_starts, np.append(ends[forward], indices[backward])

    def _reach(self, bounds: np.ndarray) -> np.ndarray:
        min_sentence_ends = np.arange(len(bounds)) + self.sentences
        default_ends = np.maximum(
            min_sentence_ends, np.searchsorted(bounds, bounds + self.min_words)
        )
        return np.minimum(
            default_ends, np.searchsorted(bounds, bounds + self.ample_words)
        )


def remove_repeated_spans(docs: DataFrame, rule: SpanRule = SpanRule()) -> DataFrame:
    """Remove each span of sentences or words that satisfies ``rule`` and also occurs earlier.

    Occurrences are ordered by ``doc_id``, then by position in the text. Spans are compared by their
    words, ignoring whitespace. Removing a word also removes its trailing whitespace.
    Adds ``kept_text``, ``removed_spans`` (UTF-8 byte ranges) and ``n_removed`` (bytes).

    If a removal would extend just one word into a longer sentence, that word is kept: the unrelated
    sentences around two copies of a passage often share a first or last word by chance.

    Null ids sort last, and ties on id are broken by text hash. Duplicate rows get the same result
    and are not deduplicated against each other. A null or empty text gives an empty ``kept_text``.

    Only the first occurrence of each span is joined back to its document, and all other spans are
    removed. A passage is therefore shuffled once per task, however many documents contain it.
    """
    keyed_docs = documents.select_key_and_text(docs)
    schema = "number int, high long, low long"
    spans = flat_map_texts(keyed_docs, lambda texts: _hash_spans(texts, rule), schema)
    grouped_spans = find_first_occurrences(spans, "number").groupBy(
        *documents.KEY_COLUMNS
    )
    numbers_col = temp_column_name()
    windows_col = temp_column_name()
    with Workspace(docs.sparkSession) as workspace:
        first_windows = find_first_windows(workspace, keyed_docs, rule.passage_words)
        first_spans = grouped_spans.agg(array_agg("number").alias("numbers"))
        combined = first_spans.unionByName(first_windows, allowMissingColumns=True)
        first_occurrences = materialize(
            combined.groupBy(*documents.KEY_COLUMNS).agg(
                first("numbers", ignorenulls=True).alias(numbers_col),
                first("windows", ignorenulls=True).alias(windows_col),
            )
        )
    inputs = documents.text().cast("binary"), col(numbers_col), col(windows_col)
    deduplicated = with_computed_columns(
        documents.attach(docs, first_occurrences),
        partial(_remove_duplicate_spans, rule),
        REMOVAL_FIELDS,
        *inputs
    )
    kept_text = col("kept_bytes").cast("string")
    return deduplicated.withColumn("kept_text", kept_text).drop(
        "kept_bytes", numbers_col, windows_col
    )


def _extract_spans(
    texts: Texts, rule: SpanRule
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each span's text index and word range, in an order independent of other texts."""
    first_words = _sentence_bounds(texts)
    text_indices = np.searchsorted(texts.words.bounds, first_words[:-1], "right") - 1
    starts, stops = rule.shortest_runs(first_words)
    valid_runs = np.flatnonzero(text_indices[starts] == text_indices[stops - 1])
    valid_runs = valid_runs[np.argsort(starts[valid_runs], kind="stable")]
    return (
        text_indices[starts[valid_runs]],
        first_words[starts[valid_runs]],
        first_words[stops[valid_runs]],
    )


def _hash_spans(column: pa.Array, rule: SpanRule) -> tuple[np.ndarray, Columns]:
    """Return each span's text index, its ``number`` within that text, and its 128-bit hash."""
    texts = Texts.of(column)
    text_indices, starts, stops = _extract_spans(texts, rule)
    span_numbers = np.arange(len(text_indices)) - np.searchsorted(
        text_indices, text_indices
    )
    return text_indices, {"number": span_numbers} | hash_word_ranges(
        texts, starts, stops
    )


def _remove_duplicate_spans(
    rule: SpanRule, column: pa.Array, firsts: pa.Array, windows: pa.Array
) -> Columns:
    """Remove all spans and windows except the first occurrences in ``firsts`` and ``windows``."""
    texts = Texts.of(column)
    spans = np.stack(_extract_spans(texts, rule))
    parent_indices = firsts.value_parent_indices().to_numpy()
    keep_indices = (
        np.searchsorted(spans[0], parent_indices) + firsts.flatten().to_numpy()
    )
    _, starts, stops = np.delete(spans, keep_indices, axis=1)
    repeat_starts = find_repeated_windows(texts, windows, rule.passage_words)
    starts = np.append(starts, repeat_starts)
    stops = np.append(stops, repeat_starts + rule.passage_words)
    text_indices, starts, stops = _merge_word_ranges(texts, starts, stops)

    word_offsets = np.append(texts.words.starts, len(texts.data))
    byte_starts = word_offsets[starts] - texts.bounds[text_indices]
    byte_ends = (
        np.minimum(word_offsets[stops], texts.bounds[text_indices + 1] - 1)
        - texts.bounds[text_indices]
    )
    ranges = pa.StructArray.from_arrays([byte_starts, byte_ends], ["start", "end"])
    return cut_block(
        column,
        to_list_array(ranges, np.searchsorted(text_indices, np.arange(len(texts) + 1))),
    )


def _merge_word_ranges(
    texts: Texts, starts: np.ndarray, stops: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Merge word ranges within each text, trimming one-word overlaps with adjacent sentences."""
    size = len(texts.words.starts) + 1
    text_indices = texts.words.owners
    covered = (
        np.cumsum(
            np.bincount(starts, minlength=size) - np.bincount(stops, minlength=size)
        )
        > 0
    )
    bounds = run_bounds(text_indices, covered[:-1])
    is_covered_run = covered[bounds[:-1]]
    starts = bounds[:-1][is_covered_run]
    stops = bounds[1:][is_covered_run]
    is_sentence_start = np.zeros(size, bool)
    is_sentence_start[_sentence_bounds(texts)] = True
    starts = starts + (is_sentence_start[starts + 1] & ~is_sentence_start[starts])
    stops = stops - (is_sentence_start[stops - 1] & ~is_sentence_start[stops])
    non_empty = starts < stops
    return text_indices[starts[non_empty]], starts[non_empty], stops[non_empty]


def _sentence_bounds(texts: Texts) -> np.ndarray:
    """Return the index of each sentence's first word, followed by the total word count."""
    word_ends = texts.words.ends
    has_closing_mark = texts.is_one_of(_CLOSING_PUNCTUATION)[word_ends - 1]
    is_sentence_end = texts.is_one_of(_SENTENCE_TERMINATORS)[
        word_ends - 1 - has_closing_mark
    ]
    is_sentence_end[np.searchsorted(word_ends, texts.lines.ends, "right") - 1] = True
    return np.append(0, np.flatnonzero(is_sentence_end) + 1)
