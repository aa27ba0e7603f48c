"""Word shingling and compact sketches for estimating Jaccard similarity."""

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_count, get
from xxhash import xxh3_128_digest

from turnwise.llm.arrays import (
    lengths_to_bounds,
    change_mask,
    mix64,
    owners,
    matrix_to_list_array,
    segment_sums,
)
from turnwise.llm.batches import Columns
from turnwise.llm.hamming import HammingIndex
from turnwise.llm.texts import Texts

SKETCH_FIELDS = (
    "n_shingles long, digest binary, signature array<long>, parity array<long>"
)

_PARITY_WORDS = 16


@dataclass(frozen=True)
class Similarity:
    """Matches texts whose shingle sets have a Jaccard similarity of at least ``percent`` percent.

    A shingle is ``words`` consecutive words, ASCII-lowercased. A shorter text is a single shingle.
    """

    words: int = 5
    percent: int = 75

    def shingles(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's sorted, distinct 64-bit shingle hashes, and the per-text bounds."""
        texts = Texts.of(column, lower=True)
        hashes, is_shingle = texts.word_windows(self.words)
        is_shingle[texts.words.bounds[:-1][texts.words.counts > 0]] = True
        hashes = hashes[is_shingle]
        bounds = lengths_to_bounds(segment_sums(is_shingle, texts.words.bounds))
        for start, end in pairwise(bounds.tolist()):
            hashes[start:end].sort()
        is_distinct = change_mask(hashes, owners(bounds))
        return hashes[is_distinct], lengths_to_bounds(segment_sums(is_distinct, bounds))

    def sketch(self, column: pa.Array, index: HammingIndex) -> Columns:
        """Compute ``SKETCH_FIELDS`` for each text. Equal sets share a ``digest`` (null if empty)."""
        hashes, bounds = self.shingles(column)
        shingle_sets = [hashes[start:end] for start, end in pairwise(bounds.tolist())]
        return {
            "n_shingles": np.diff(bounds),
            "digest": [
                xxh3_128_digest(shingles) if len(shingles) else None
                for shingles in shingle_sets
            ],
            "signature": matrix_to_list_array(
                index.pack(_compute_minhashes(hashes, bounds, index.symbols))
            ),
            "parity": matrix_to_list_array(_compute_parity_sketches(hashes, bounds)),
        }

    def is_possible(self, left: Column, right: Column) -> Column:
        """Return a prefilter predicate that is false only if the sketches rule out a match.

        The similarity threshold caps the size of the symmetric difference. Both the difference in
        set sizes and the Hamming distance between the parity sketches are lower bounds on it.
        """
        total_size = left.n_shingles + right.n_shingles
        parity_distance = sum(
            bit_count(get(left.parity, word).bitwiseXOR(get(right.parity, word)))
            for word in range(_PARITY_WORDS)
        )

        def is_within_threshold(difference: Column) -> Column:
            return difference * (100 + self.percent) <= total_size * (
                100 - self.percent
            )

        return is_within_threshold(
            F.abs(left.n_shingles - right.n_shingles)
        ) & is_within_threshold(parity_distance)

    def confirm(self, left: pa.Array, right: pa.Array) -> Columns:
        """Flag each text pair as ``alike`` if its exact Jaccard similarity meets the threshold."""
        (left_hashes, left_bounds), (right_hashes, right_bounds) = self.shingles(
            left
        ), self.shingles(right)
        pair_bounds = zip(
            pairwise(left_bounds.tolist()), pairwise(right_bounds.tolist())
        )
        intersection_sizes = np.array(
            [
                len(np.intersect1d(left_hashes[a:b], right_hashes[c:d], True))
                for (a, b), (c, d) in pair_bounds
            ]
        )
        union_sizes = np.diff(left_bounds) + np.diff(right_bounds) - intersection_sizes
        return {
            "alike": (intersection_sizes > 0)
            & (100 * intersection_sizes >= self.percent * union_sizes)
        }


def _compute_minhashes(
    hashes: np.ndarray, bounds: np.ndarray, num_permutations: int
) -> np.ndarray:
    """Return each set's minimum under ``num_permutations`` permutations of the 32-bit integers."""
    hashes32 = (hashes >> 32).astype(np.uint32)
    is_nonempty = bounds[:-1] < bounds[1:]
    multipliers = (
        mix64(np.arange(1, num_permutations + 1, dtype=np.uint64)).astype(np.uint32) | 1
    )
    minhashes = np.zeros((len(is_nonempty), num_permutations), np.uint32)
    for i, multiplier in enumerate(multipliers):
        minhashes[is_nonempty, i] = np.minimum.reduceat(
            hashes32 * multiplier, bounds[:-1][is_nonempty]
        )
    return minhashes


def _compute_parity_sketches(hashes: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Bucket each set's hashes and store the parity of each bucket's count in one bit."""
    parities = np.zeros((len(bounds) - 1) * _PARITY_WORDS, np.uint64)
    word_indices = (
        owners(bounds) * _PARITY_WORDS + (hashes >> 6).view(np.int64) % _PARITY_WORDS
    )
    np.bitwise_xor.at(parities, word_indices, np.uint64(1) << (hashes & 63))
    return parities.view(np.int64).reshape(-1, _PARITY_WORDS)
