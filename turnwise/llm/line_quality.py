"""Document quality filtering using count-based heuristics and line-level boilerplate detection.

A conditional random field (CRF) labels each non-blank line as content or boilerplate, based on its
surface features, text, position and the labels of neighbouring lines.
"""

import string
from functools import cached_property
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, countDistinct, greatest, lit

from turnwise.llm import documents
from turnwise.llm.arrays import (
    GOLDEN_RATIO_64,
    lengths_to_bounds,
    change_mask,
    mix64,
    duplicate_mask,
    matrix_to_list_array,
    run_bounds,
    segment_sums,
    to_list_array,
)
from turnwise.llm.batches import Columns, flat_map_texts, with_computed_columns
from turnwise.llm.chain_crf import ChainCrf, fit_chain_crf
from turnwise.llm.fitting import sample_rated_documents
from turnwise.llm.texts import WHITE_SPACE, Texts

SYMBOLS = b"#*$%&|<>"
FEATURE_BITS = 16

_CONTINUATION_BYTES = bytes(range(0x80, 0xC0))
_RATIO_BIN_EDGES = (0.001, 0.02, 0.05, 0.1, 0.2, 0.4, 0.7)
_FEATURES_PER_LINE = 12
_FIELDS = """
    n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long,
    n_content_words long, boilerplate_spans array<struct<start: int, end: int>>
"""


def fit_line_model(
    docs: DataFrame,
    ratings: DataFrame,
    max_examples: int = 5_000,
    min_contexts: int = 5,
) -> ChainCrf:
    """Fit the CRF to the lines of at most ``max_examples`` rated documents.

    Training is weakly supervised, so no line labels are needed. ``ratings`` has ``doc_id`` and a
    ``grade``, which is 0 for junk. A line is labelled boilerplate if its document is junk, or if it
    appears in at least ``min_contexts`` distinct contexts across ``docs``. Duplicates of a document
    share one context, so they do not make its lines boilerplate. Without ratings, the model
    classifies every line as content.
    """

    def extract_contexts(column: pa.Array) -> tuple[np.ndarray, Columns]:
        lines = _Lines(column)
        return lines.owners, {
            "line": lines.hashes.view(np.int64),
            "host": lines.hosts(),
        }

    def extract_features(column: pa.Array) -> tuple[np.ndarray, Columns]:
        lines = _Lines(column)
        features = matrix_to_list_array(lines.features())
        hashes = lines.hashes.view(np.int64)
        return lines.owners, {
            "place": lines.places,
            "line": hashes,
            "features": features,
        }

    frequent_lines = (
        flat_map_texts(
            documents.select_key_and_text(docs).select("text"),
            extract_contexts,
            "line long, host long",
        )
        .groupBy("line")
        .agg(countDistinct("host").alias("hosts"))
        .filter(col("hosts") >= min_contexts)
    )
    sample = sample_rated_documents(docs, ratings, max_examples)
    lines = flat_map_texts(
        sample, extract_features, "place long, line long, features array<int>"
    )
    is_content = (col("grade") > 0) & col("hosts").isNull()
    labelled = lines.join(frequent_lines, "line", "left").withColumn(
        "content", is_content
    )
    table = labelled.toArrow().sort_by(
        [("doc_id", "ascending"), ("place", "ascending")]
    )
    features = table["features"].combine_chunks().flatten().to_numpy()
    return fit_chain_crf(
        features.reshape(-1, _FEATURES_PER_LINE),
        table["content"].to_numpy(),
        run_bounds(table["doc_id"].to_numpy()),
        1 << FEATURE_BITS,
    )


def classify_lines(
    docs: DataFrame,
    model: ChainCrf,
    min_content_share: float = 0.5,
    min_words: int = 50,
    max_repeat_percent: int = 50,
) -> DataFrame:
    """Add quality counts, ``boilerplate_spans`` (line offsets in UTF-8 bytes) and a ``kept`` flag.

    The counts are ``n_words``, ``word_chars`` (code points in words), ``n_symbols``,
    ``n_dup_lines`` (non-blank lines that duplicate an earlier one), ``n_repeat_words`` (words
    covered by a trigram repeated within the text) and ``n_content_words``. Texts with too few words
    or too many repeated words are flagged ``base_failed``. The rest are kept if ``content_share``,
    the fraction of words in content lines, is at least ``min_content_share``.

    Results depend only on the text, so ids may be null or duplicated. A null or empty text gets
    zero for every count and fails. A line whose label scores tie is classified as content.
    """
    with_counts = with_computed_columns(
        docs, lambda t: _Lines(t).summary(model), _FIELDS, documents.text()
    )
    n_words = col("n_words")
    base_failed = (n_words < min_words) | (
        100 * col("n_repeat_words") > max_repeat_percent * n_words
    )
    content_share = col("n_content_words") / greatest(n_words, lit(1))
    passes_filter = ~base_failed & (content_share >= min_content_share)
    return with_counts.withColumns(
        {
            "base_failed": base_failed,
            "content_share": content_share,
            "kept": passes_filter,
        }
    )


class _Lines:
    """The non-blank lines in a batch of texts."""

    def __init__(self, column: pa.Array):
        self.texts = texts = Texts.of(column)
        self.owners = texts.lines.owners
        self.places = np.arange(len(self.owners)) - texts.lines.bounds[self.owners]
        self.hashes = texts.hashes(texts.lines)
        self._byte_bounds = np.append(texts.lines.starts, len(texts.data))
        self._word_bounds = np.searchsorted(texts.words.starts, self._byte_bounds)
        self._word_counts = np.diff(self._word_bounds)

    @cached_property
    def _duplicates(self) -> np.ndarray:
        """A mask of the lines that duplicate an earlier line in the same text."""
        is_duplicate = np.ones(len(self.owners), bool)
        is_duplicate[
            np.unique(self.hashes + self.owners.view(np.uint64), return_index=True)[1]
        ] = False
        return is_duplicate

    @cached_property
    def _repeat_words(self) -> np.ndarray:
        """The number of words per line covered by a trigram that repeats within the same text."""
        hashes, is_complete = self.texts.word_windows(3)
        hashes += self.texts.words.owners.view(np.uint64)
        starts = np.flatnonzero(is_complete)[duplicate_mask(hashes[is_complete])]
        covered = np.zeros(len(is_complete), bool)
        covered[starts] = covered[starts + 1] = covered[starts + 2] = True
        return segment_sums(covered, self._word_bounds)

    def _count(self, char_class: bytes) -> np.ndarray:
        match_offsets = np.flatnonzero(self.texts.is_one_of(char_class))
        return np.diff(np.searchsorted(match_offsets, self._byte_bounds))

    def hosts(self) -> np.ndarray:
        """Return each line's context hash: a MinHash of the other lines in its text.

        Near-duplicate documents usually produce the same hash.
        """
        hashes = self.texts.word_windows(3)[0].view(np.int64)
        minhashes = np.minimum.reduceat(hashes, self._word_bounds[:-1])
        sorted_minhashes = minhashes[np.lexsort((minhashes, self.owners))]
        starts = self.texts.lines.bounds[self.owners]
        ends = self.texts.lines.bounds[self.owners + 1]
        return sorted_minhashes[
            np.minimum(starts + (minhashes == sorted_minhashes[starts]), ends - 1)
        ]

    def features(self) -> np.ndarray:
        """Return a row of hashed feature indices for each line."""
        texts, word_counts = self.texts, self._word_counts
        lengths = texts.lines.ends - texts.lines.starts
        char_classes = (
            SYMBOLS,
            string.ascii_uppercase.encode(),
            string.digits.encode(),
            b".,;:!?",
        )
        size_bin = np.log2(word_counts * word_counts).astype(np.int64)
        position = change_mask(self.owners) + 2 * np.roll(change_mask(self.owners), -1)
        raw_features = [
            *(
                np.digitize(self._count(char_class) / lengths, _RATIO_BIN_EDGES)
                for char_class in char_classes
            ),
            np.digitize(self._repeat_words / word_counts, _RATIO_BIN_EDGES),
            np.minimum(lengths // word_counts, 16),
            size_bin,
            4 * size_bin + position,
            self._duplicates,
            texts.data[texts.words.ends[self._word_bounds[1:] - 1] - 1],
            texts.word_hashes[self._word_bounds[:-1]],
            self.hashes,
        ]
        values = np.stack(
            [feature.astype(np.uint64) for feature in raw_features], axis=1
        )
        hashed = mix64(
            values + np.arange(_FEATURES_PER_LINE, dtype=np.uint64) * GOLDEN_RATIO_64
        )
        return (hashed >> (64 - FEATURE_BITS)).astype(np.int32)

    def summary(self, model: ChainCrf) -> Columns:
        """Return the quality counts and boilerplate spans of each text."""
        texts, lines = self.texts, self.texts.lines
        is_content = model.decode(self.features(), lines.bounds)
        text_starts = texts.bounds[self.owners]
        span_offsets = [
            (offsets - text_starts)[~is_content].astype(np.int32)
            for offsets in (lines.starts, lines.ends)
        ]
        spans = pa.StructArray.from_arrays(span_offsets, ["start", "end"])
        return {
            "n_words": texts.words.counts,
            "word_chars": segment_sums(
                ~texts.is_one_of(WHITE_SPACE + _CONTINUATION_BYTES), texts.bounds
            ),
            "n_symbols": segment_sums(self._count(SYMBOLS), lines.bounds),
            "n_dup_lines": segment_sums(self._duplicates, lines.bounds),
            "n_repeat_words": segment_sums(self._repeat_words, lines.bounds),
            "n_content_words": segment_sums(
                self._word_counts * is_content, lines.bounds
            ),
            "boilerplate_spans": to_list_array(
                spans, lengths_to_bounds(segment_sums(~is_content, lines.bounds))
            ),
        }
