"""Vectorized byte-pair encoding (BPE) of short words, producing the same ids as ``tokenizers``.

The library takes about 20 microseconds per uncached word, and a corpus has a long tail of rare
words. Plain words need no Unicode handling, so all those in a block are merged in one batch.
"""

import string

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from turnwise.llm.arrays import lengths_to_bounds, change_mask

ID_TYPE = np.dtype("<u4")

# Latin-1 letters and printable ASCII, except characters that start a contraction or special token.
_PLAIN_WORD = "^[!-&(-;=-~À-ÖØ-öø-ÿ]{1,24}$"
# The pre-tokenizer split reproduced here: contractions, letter runs, single digits, symbol runs.
_SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
_PRETOKENIZERS = [
    {
        "type": "Split",
        "pattern": {"Regex": _SPLIT},
        "behavior": "Removed",
        "invert": True,
    },
    {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "trim_offsets": True,
        "use_regex": False,
    },
]

_OTHER, _LETTER, _DIGIT = range(3)
_BYTE_CLASSES = np.full(256, _OTHER, np.uint8)
_BYTE_CLASSES[[*string.ascii_lowercase.encode(), *range(128, 256)]] = _LETTER
_BYTE_CLASSES[list(string.digits.encode())] = _DIGIT
_NO_MERGE = np.iinfo(np.uint32).max


class WordMerges:
    """The merge table of a lowercasing byte-level BPE tokenizer with an end-of-word suffix."""

    def __init__(self, description: dict):
        model = description["model"]
        vocab = model["vocab"]
        suffix = model["end_of_word_suffix"]
        self._inner = np.array([vocab[char] for char in _byte_alphabet()], np.int32)
        self._final = np.array(
            [vocab[char + suffix] for char in _byte_alphabet()], np.int32
        )
        self._edge = max(vocab.values()) + 1
        merges = [
            (vocab[left], vocab[right], vocab[left + right])
            for left, right in model["merges"]
        ]
        left, right, self._merged = np.array(merges, np.int32).T.copy()
        self._pairs = pd.Index(self._pair_key(left, right))

    @staticmethod
    def fits(description: dict) -> bool:
        """Return whether this class supports a tokenizer, given its parsed JSON config."""
        model = description["model"]
        unsupported_options = ("dropout", "continuing_subword_prefix", "ignore_merges")
        return (
            (description["normalizer"] or {}).get("normalizers") == _NORMALIZERS
            and (description["pre_tokenizer"] or {}).get("pretokenizers")
            == _PRETOKENIZERS
            and bool(model.get("end_of_word_suffix"))
            and not any(map(model.get, unsupported_options))
        )

    @staticmethod
    def are_plain(words: pa.Array) -> np.ndarray:
        """Return a boolean mask of the words that ``encode`` supports."""
        return pc.match_substring_regex(words, _PLAIN_WORD).to_numpy(
            zero_copy_only=False
        )

    def encode(self, words: pa.Array) -> pa.Array:
        """Return the token ids of each plain word, packed as ``ID_TYPE`` bytes."""
        words = pc.utf8_lower(words)
        bounds = lengths_to_bounds(pc.binary_length(words).to_numpy())
        data = np.frombuffer(words.buffers()[2] or b"", np.uint8, bounds[-1])
        classes = _BYTE_CLASSES[data]
        is_boundary = np.append(change_mask(classes) | (classes == _DIGIT), True)
        is_boundary[bounds] = True
        symbols = np.where(is_boundary[1:], self._final[data], self._inner[data])
        merged = self._merge(symbols, np.flatnonzero(is_boundary))
        token_positions = np.flatnonzero(merged != self._edge)
        offsets = (np.searchsorted(token_positions, bounds) * ID_TYPE.itemsize).astype(
            np.int32
        )
        buffers = [
            None,
            pa.py_buffer(offsets),
            pa.py_buffer(merged[token_positions].astype(ID_TYPE)),
        ]
        return pa.Array.from_buffers(pa.binary(), len(words), buffers)

    def _merge(self, symbols: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Fully merge each pre-token and pad it to its original length with the ``_edge`` sentinel.

        Pre-tokens of equal length form the columns of a matrix whose last row is padding. Each
        applies its lowest-ranked merge, then joins the batch that is one symbol shorter.
        """
        lengths = np.diff(bounds)
        max_length = lengths.max(initial=0)
        initial_ranks = self._ranks(symbols, np.roll(symbols, -1))
        initial_ranks[bounds[1:] - 1] = _NO_MERGE
        result = np.full(len(symbols), self._edge, np.int32)
        starts = np.zeros(0, np.int64)
        matrix = np.zeros((max_length + 1, 0), np.int32)
        ranks = np.zeros((max_length, 0), np.uint32)
        for length in range(max_length, 0, -1):
            rows = np.arange(length)[:, None]
            new_starts = bounds[:-1][lengths == length]
            padding = np.full(len(new_starts), self._edge, np.int32)
            starts = np.append(starts, new_starts)
            matrix = np.hstack(
                [matrix, np.vstack([symbols[new_starts + rows], padding])]
            )
            ranks = np.hstack([ranks, initial_ranks[new_starts + rows]])

            min_ranks = ranks.min(axis=0)
            done = np.flatnonzero(min_ranks == _NO_MERGE)
            active = np.flatnonzero(min_ranks != _NO_MERGE)
            result[starts[done] + rows] = matrix[:-1].take(done, axis=1)
            starts = starts[active]
            matrix = matrix.take(active, 1)
            ranks = ranks.take(active, 1)

            merge_rows = ranks.argmin(axis=0)
            columns = np.arange(len(starts))
            before_merge = rows < merge_rows
            matrix = np.where(before_merge, matrix[:-1], matrix[1:])
            ranks = np.where(before_merge[:-1], ranks[:-1], ranks[1:])
            if len(starts):
                matrix[merge_rows, columns] = merged = self._merged[min_ranks[active]]
                ranks[merge_rows - 1, columns] = self._ranks(
                    matrix[merge_rows - 1, columns], merged
                )
                ranks[merge_rows, columns] = self._ranks(
                    merged, matrix[merge_rows + 1, columns]
                )
        return result

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return self._pairs.get_indexer(self._pair_key(left, right)).astype(np.uint32)

    def _pair_key(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return left * np.int64(self._edge + 1) + right


def _byte_alphabet() -> list[str]:
    """Map each byte to its own character if visible, or else to the next unused one from U+0100."""
    fallback_chars = map(chr, range(256, 512))
    chars = map(chr, range(256))
    return [
        char if char.isprintable() and char != " " else next(fallback_chars)
        for char in chars
    ]
