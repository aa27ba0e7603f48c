"""Find the first occurrence of each word window (n-gram) without shuffling every window.

1. Compute each window's anchor (minimizer): its half-width n-gram with the smallest hash. Equal
   windows have equal anchors. Consecutive windows that share an anchor form a phrase.
2. Deduplicate phrases, keeping the earliest. A repeated phrase cannot contain a first occurrence.
3. If a phrase's anchor is unique after deduplication, all of its windows are first occurrences.
4. Hash and deduplicate the windows of the remaining phrases individually.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_agg, col, inline, lit, struct
from xxhash import xxh3_128_digest

from turnwise.llm import documents
from turnwise.llm.arrays import (
    lengths_to_bounds,
    from_list_array,
    owners,
    run_bounds,
    to_list_array,
)
from turnwise.llm.batches import Columns, flat_map_texts, with_computed_columns
from turnwise.llm.texts import Texts
from turnwise.llm.workspace import Workspace

_PHRASE_FIELDS = "start int, count int, anchor long, high long, low long"
_WINDOW_FIELDS = "hashed array<struct<start: int, high: long, low: long>>"
_POSITION_MASK = np.uint64((1 << 32) - 1)


def find_first_windows(
    workspace: Workspace, keyed_docs: DataFrame, width: int
) -> DataFrame:
    """Return, per document, the ``windows`` of ``width`` words that first occur in it.

    Each entry describes ``count`` consecutive windows beginning at word offset ``start``.
    ``keyed_docs`` holds each document's key and text. Documents with no such window are omitted.
    """
    phrases = flat_map_texts(
        keyed_docs, partial(_extract_phrases, width), _PHRASE_FIELDS
    )
    with Workspace(keyed_docs.sparkSession) as scratch:
        first_phrases = scratch.store(
            find_first_occurrences(phrases, "start", "count", "anchor")
        )
        anchor_counts = first_phrases.groupBy("anchor").count()
        shared_anchors = scratch.store(
            anchor_counts.filter(col("count") > 1).select("anchor")
        )
        candidates = scratch.store(
            _group_by_document(first_phrases.join(shared_anchors, "anchor", "semi"))
        )
        candidate_docs = documents.attach(keyed_docs, candidates, "inner")
        inputs = col("text"), col("windows")
        hashed = with_computed_columns(
            candidate_docs, partial(_hash_windows, width), _WINDOW_FIELDS, *inputs
        )
        windows = hashed.select(*documents.KEY_COLUMNS, inline("hashed"))
        first_windows = scratch.store(
            find_first_occurrences(windows, "start")
        ).withColumn("count", lit(1))
        unique_anchor_phrases = first_phrases.join(
            shared_anchors, "anchor", "anti"
        ).drop("anchor")
        return workspace.store(
            _group_by_document(unique_anchor_phrases.unionByName(first_windows))
        )


def find_repeated_windows(
    texts: Texts, first_windows: pa.Array, width: int
) -> np.ndarray:
    """Return the batch word offset of each window that is not in its text's ``first_windows``."""
    is_repeated = _window_start_mask(texts, width)
    is_repeated[_expand_window_ranges(texts, first_windows)[1]] = False
    return np.flatnonzero(is_repeated)


def find_first_occurrences(hashed: DataFrame, *fields: str) -> DataFrame:
    """Return, per hash, the earliest document's key and the smallest ``fields`` in that document."""
    sort_key = struct(col("doc_id").isNull(), *documents.KEY_COLUMNS, *fields)
    first_occurrences = hashed.groupBy("high", "low").agg(
        F.min(sort_key).alias("place")
    )
    return first_occurrences.select("place.*").select(*documents.KEY_COLUMNS, *fields)


def hash_word_ranges(
    texts: Texts, starts: np.ndarray, ends: np.ndarray
) -> dict[str, np.ndarray]:
    """Return the ``high`` and ``low`` halves of a 128-bit hash of each word range."""
    hash_bytes = texts.word_hashes.tobytes()
    byte_ranges = zip((8 * starts).tolist(), (8 * ends).tolist())
    digests = b"".join(
        [xxh3_128_digest(hash_bytes[start:end]) for start, end in byte_ranges]
    )
    high, low = np.frombuffer(digests, np.int64).reshape(-1, 2).T
    return {"high": high, "low": low}


def _group_by_document(windows: DataFrame) -> DataFrame:
    window_ranges = array_agg(struct("start", "count")).alias("windows")
    return windows.groupBy(*documents.KEY_COLUMNS).agg(window_ranges)


def _extract_phrases(width: int, column: pa.Array) -> tuple[np.ndarray, Columns]:
    """Return each phrase's text index, window range, anchor hash and content hash."""
    texts = Texts.of(column)
    anchor_width = (width + 1) // 2
    hashes, _ = texts.word_windows(anchor_width)
    windows = np.flatnonzero(_window_start_mask(texts, width))
    anchors = _sliding_argmin(hashes, width - anchor_width + 1)[windows]
    bounds = run_bounds(anchors)
    word_offsets = windows[bounds[:-1]]
    counts = np.diff(bounds)
    text_indices = np.searchsorted(texts.words.bounds, word_offsets, "right") - 1
    starts = word_offsets - texts.words.bounds[text_indices]
    fields = {
        "start": starts,
        "count": counts,
        "anchor": hashes[anchors[bounds[:-1]]].view("i8"),
    }
    return text_indices, fields | hash_word_ranges(
        texts, word_offsets, word_offsets + counts - 1 + width
    )


def _sliding_argmin(hashes: np.ndarray, window_size: int) -> np.ndarray:
    """Return the index of the minimum in the window of ``window_size`` starting at each hash.

    Only the upper 32 bits are compared, and ties resolve to the lowest index.
    """
    sort_keys = hashes & ~_POSITION_MASK | np.arange(len(hashes), dtype=np.uint64)
    min_keys = sort_keys.copy()
    for offset in range(1, window_size):
        np.minimum(min_keys[:-offset], sort_keys[offset:], out=min_keys[:-offset])
    return (min_keys & _POSITION_MASK).astype(np.int64)


def _hash_windows(width: int, column: pa.Array, windows: pa.Array) -> Columns:
    """Return the ``start`` offset and hash of every window in each text's ``windows``."""
    texts = Texts.of(column)
    text_indices, word_offsets = _expand_window_ranges(texts, windows)
    starts = word_offsets - texts.words.bounds[text_indices]
    fields = {"start": starts} | hash_word_ranges(
        texts, word_offsets, word_offsets + width
    )
    hashed = pa.StructArray.from_arrays(list(fields.values()), list(fields))
    return {
        "hashed": to_list_array(
            hashed, np.searchsorted(text_indices, np.arange(len(texts) + 1))
        )
    }


def _expand_window_ranges(
    texts: Texts, windows: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    """Expand ``(start, count)`` ranges into each window's text index and batch word offset."""
    phrases, bounds = from_list_array(windows)
    window_bounds = lengths_to_bounds(phrases.field("count").to_numpy())
    phrase_indices = owners(window_bounds)
    text_indices = owners(bounds)[phrase_indices]
    offsets = np.arange(len(phrase_indices)) - window_bounds[phrase_indices]
    return (
        text_indices,
        texts.words.bounds[text_indices]
        + phrases.field("start").to_numpy()[phrase_indices]
        + offsets,
    )


def _window_start_mask(texts: Texts, width: int) -> np.ndarray:
    """Return a mask of the words that start a full window of ``width`` words within their text."""
    ends = np.repeat(texts.words.bounds[1:], texts.words.counts)
    return ends - np.arange(len(ends)) >= width
