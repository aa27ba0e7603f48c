"""Prefix-free parsing for sorting the suffixes of a corpus.

Based on Boucher et al., "Prefix-Free Parsing for Building Big BWTs" (2019). Selected fixed-length
strings act as triggers, and a phrase spans from one trigger to the end of the next. No phrase
suffix that includes the closing trigger is a proper prefix of another. Corpus suffixes therefore
sort first by that suffix in the phrase dictionary, and then by the parse suffix that follows it.

This module only needs to sort to a fixed depth. A *window* is a suffix truncated to that depth, and
is assigned to the first trigger it contains. Equal windows have the same trigger at the same
offset, so each trigger's windows can be sorted independently.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from turnwise.llm.arrays import change_mask, find_true_runs
from turnwise.llm.texts import Texts

# Size of the digest that replaces a context's trigger, which makes up about half of its bytes.
DIGEST_BYTES = 16

_ROLLING_BASE = np.uint32(0x9E3779B1)


@dataclass(frozen=True)
class PrefixFreeParser:
    """Parser that selects triggers so that every window of ``depth`` bytes contains one.

    A string is a trigger if its first or last n-gram has the minimum rolling hash (a closed
    syncmer). Unlike testing the hash against a modulus, this bounds the trigger gap for any input.
    """

    depth: int

    @property
    def gram(self) -> int:
        """The n-gram size of the rolling hash, in bytes."""
        return min(8, self.depth // 2)

    @property
    def gap(self) -> int:
        """The maximum distance between consecutive triggers."""
        return (self.depth - self.gram + 1) // 2

    @property
    def trigger_length(self) -> int:
        """The number of bytes in a trigger."""
        return self.gap + self.gram

    @property
    def short_depth(self) -> int:
        """The length of a window after its trigger is replaced with a digest."""
        return self.depth - self.trigger_length + DIGEST_BYTES

    def parse(self, texts: Texts) -> tuple[np.ndarray, dict[str, np.ndarray]]:
        """Return the text index and metadata columns for each phrase in which a window starts.

        ``count`` is the number of windows starting in the phrase, and ``start`` is the first one's
        offset in the text. ``lead`` is the byte distance from there to the phrase's closing
        trigger, and ``trigger`` is that trigger's hash.
        """
        positions = self._triggers(texts.data)
        text_indices = np.searchsorted(texts.bounds, positions, "right") - 1
        first = np.maximum(np.append(0, positions + 1)[:-1], texts.bounds[text_indices])
        last = np.minimum(positions, texts.bounds[text_indices + 1] - 1 - self.depth)
        positions, text_indices, first, last = (
            x[first <= last] for x in (positions, text_indices, first, last)
        )
        trigger_hashes = texts.hashes(
            texts.spans(positions, positions + self.trigger_length)
        )
        return text_indices, {
            "start": first - texts.bounds[text_indices],
            "count": last - first + 1,
            "lead": positions - first,
            "trigger": trigger_hashes.view(np.int64),
        }

    def _triggers(self, data: np.ndarray) -> np.ndarray:
        if len(data) < self.trigger_length:
            return np.zeros(0, np.int64)
        hashes = np.zeros(len(data) - self.gram + 1, np.uint32)
        for step in range(self.gram):
            hashes += data[step : step + len(hashes)]
            hashes *= _ROLLING_BASE
        rolling_min, width = hashes, 1
        while width <= self.gap:
            step = min(width, self.gap + 1 - width)
            rolling_min = np.minimum(rolling_min[:-step], rolling_min[step:])
            width = width + step
        return np.flatnonzero(
            (hashes[: -self.gap] == rolling_min) | (hashes[self.gap :] == rolling_min)
        )

    def unique_windows(
        self, contexts: Texts, leads: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return runs of unique windows as arrays of context index, start offset and run length.

        A window is unique if it differs from both of its neighbours in suffix order. A context
        covers all windows of a phrase: the phrase, with its closing trigger replaced by a digest,
        plus the following bytes that those windows span. All distinct contexts for a trigger must
        be passed in the same call.
        """
        lengths = np.diff(contexts.bounds) - 1
        depth = self.short_depth
        padded = np.pad(contexts.data, (self.gap, depth))
        aligned = sliding_window_view(padded, self.gap + depth)[
            contexts.bounds[:-1] + leads
        ]
        offsets = np.arange(-self.gap, depth)
        aligned[
            (offsets < -leads[:, None]) | (offsets >= (lengths - leads)[:, None])
        ] = 0

        suffix_array, lcp = _build_parse_suffix_array(aligned[:, self.gap :])
        leads, suffix_lengths = leads[suffix_array], (lengths - leads)[suffix_array]
        dictionary, phrase_ids = _distinct_rows(
            aligned[suffix_array, : self.gap + DIGEST_BYTES]
        )
        is_unique = np.zeros((len(leads), self.gap + 1), bool)
        for lead, ranks in enumerate(_suffix_ranks(dictionary, self.gap)):
            rows = np.flatnonzero((leads >= lead) & (suffix_lengths >= depth - lead))
            rows = rows[np.argsort(ranks[phrase_ids[rows]], kind="stable")]
            parse_ranks = np.cumsum(lcp < depth - lead)
            is_run_start = change_mask(ranks[phrase_ids[rows]], parse_ranks[rows])
            unique_rows = rows[is_run_start & np.roll(is_run_start, -1)]
            is_unique[suffix_array[unique_rows], leads[unique_rows] - lead] = True
        starts, ends = find_true_runs(is_unique.ravel())
        return *np.divmod(starts, self.gap + 1), ends - starts


def _rows_to_byte_strings(matrix: np.ndarray) -> np.ndarray:
    return np.ascontiguousarray(matrix).view(f"S{matrix.shape[1]}").ravel()


def _distinct_rows(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct rows of a byte matrix, and each input row's index into them."""
    _, first_indices, ranks = np.unique(
        _rows_to_byte_strings(matrix), return_index=True, return_inverse=True
    )
    return matrix[first_indices], ranks


def _build_parse_suffix_array(suffixes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the parse's suffix array and its longest common prefix (LCP) array, in bytes.

    Phrases are prefix-free, so phrase sequences sort in the same order as their underlying bytes.
    """
    suffix_array = np.argsort(_rows_to_byte_strings(suffixes), kind="stable")
    mismatches = np.diff(suffixes[suffix_array], axis=0) != 0
    lcp = np.where(mismatches.any(axis=1), mismatches.argmax(axis=1), suffixes.shape[1])
    return suffix_array, np.append(0, lcp)


def _suffix_ranks(dictionary: np.ndarray, trigger_column: int) -> Iterator[np.ndarray]:
    """Yield the ranks of the dictionary suffixes that start 0, 1, ... bytes before the trigger.

    Each ordering is induced from the previous one by a stable sort on the prepended byte.
    """
    ranks = _distinct_rows(dictionary[:, trigger_column:])[1]
    order = np.argsort(ranks)
    for leading_bytes in np.ascontiguousarray(dictionary[:, :trigger_column].T)[::-1]:
        yield ranks
        order = order[np.argsort(leading_bytes[order], kind="stable")]
        next_ranks = np.empty_like(ranks)
        next_ranks[order] = np.cumsum(change_mask(leading_bytes[order], ranks[order]))
        ranks = next_ranks
