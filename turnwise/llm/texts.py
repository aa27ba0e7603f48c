"""Vectorized word splitting, line splitting and hashing for texts stored in one UTF-8 buffer."""

from collections.abc import Iterable, Sequence
from functools import cached_property
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from xxhash import xxh3_64_intdigest

from turnwise.llm.arrays import (
    GOLDEN_RATIO_64,
    lengths_to_bounds,
    mix64,
    owners,
    find_true_runs,
)

WHITE_SPACE = b" \t\n\v\f\r"

_MAX_VECTORIZED_HASH_BYTES = 24
_PREFIX_BYTE_MASKS = np.array(
    [(1 << 8 * n_bytes) - 1 for n_bytes in range(9)], np.uint64
)


class Spans(NamedTuple):
    """Sorted byte ranges of a block; those in ``bounds[i]:bounds[i+1]`` belong to text ``i``."""

    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        """The number of spans in each text."""
        return np.diff(self.bounds)

    @property
    def owners(self) -> np.ndarray:
        """The index of the text containing each span."""
        return owners(self.bounds)


class Texts:
    """Concatenated texts, each followed by a newline so that no word or line spans two texts."""

    def __init__(self, texts: Sequence[bytes]):
        self.raw = b"\n".join([*texts, b""])
        self.data = np.frombuffer(self.raw, np.uint8)
        self.bounds = lengths_to_bounds(np.array([len(text) + 1 for text in texts]))

    @classmethod
    def of(cls, column: pa.Array, lower: bool = False) -> "Texts":
        """Read a string or binary column, treating null as empty. ``lower`` lowercases A-Z only."""
        texts = column.cast(pa.large_binary()).fill_null(b"").to_pylist()
        return cls([text.lower() for text in texts] if lower else texts)

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def is_one_of(self, byte_values: Iterable[int]) -> np.ndarray:
        """Return a boolean mask of the bytes that are in ``byte_values``."""
        table = bytearray(256)
        for value in byte_values:
            table[value] = 1
        return np.frombuffer(self.raw.translate(table), bool)

    def spans(self, starts: np.ndarray, ends: np.ndarray) -> Spans:
        """Assign ascending byte ranges to the texts in which they start."""
        return Spans(starts, ends, np.searchsorted(starts, self.bounds))

    @cached_property
    def words(self) -> Spans:
        """The spans of all words, delimited by ASCII whitespace."""
        return self.spans(*find_true_runs(~self.is_one_of(WHITE_SPACE)))

    @cached_property
    def word_hashes(self) -> np.ndarray:
        """The hash of each word."""
        return self.hashes(self.words)

    @cached_property
    def lines(self) -> Spans:
        """The spans of all non-blank lines, excluding their trailing newlines."""
        ends = np.flatnonzero(self.data == ord("\n"))
        starts = np.append(0, ends + 1)[:-1]
        has_words = np.diff(np.searchsorted(self.words.starts, ends), prepend=0) > 0
        return self.spans(starts[has_words], ends[has_words])

    def hashes(self, spans: Spans, lower: bool = False) -> np.ndarray:
        """Return a 64-bit hash of each span. Short spans are hashed in vectorized 8-byte steps."""
        raw = (self.raw.lower() if lower else self.raw) + bytes(8)
        uint64_view = np.ndarray(len(raw) - 7, "<u8", raw, strides=(1,))
        starts = spans.starts
        lengths = spans.ends - spans.starts
        hashes = lengths.astype(np.uint64) * GOLDEN_RATIO_64
        pending = slice(None)
        for offset in range(0, _MAX_VECTORIZED_HASH_BYTES, 8):
            masks = _PREFIX_BYTE_MASKS[np.minimum(lengths[pending] - offset, 8)]
            chunks = uint64_view[starts[pending] + offset] & masks
            hashes[pending] = mix64(hashes[pending] ^ chunks)
            pending = np.flatnonzero(lengths > offset + 8)
        long_spans = zip(starts[pending].tolist(), spans.ends[pending].tolist())
        hashes[pending] = np.array(
            [xxh3_64_intdigest(raw[a:b]) for a, b in long_spans], np.uint64
        )
        return hashes

    def word_windows(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the hash of the ``width``-word window at each word, and a mask of full windows.

        Windows near the end of a text are truncated to the remaining words.
        """
        n_words = len(self.word_hashes)
        remaining = np.repeat(self.words.bounds[1:], self.words.counts) - np.arange(
            n_words
        )
        padded = np.append(self.word_hashes, np.zeros(width, np.uint64))
        hashes = np.zeros(n_words, np.uint64)
        for offset in range(width):
            hashes *= GOLDEN_RATIO_64
            np.add(
                hashes,
                padded[offset : offset + n_words],
                out=hashes,
                where=remaining > offset,
            )
        return mix64(hashes), remaining >= width
