"""SentencePiece BPE merging, with deterministic dropout based on a keyed hash.

Based on Provilkov et al., "BPE-Dropout" (2020). The agenda is a priority queue of adjacent symbol
pairs that form a vocabulary piece. The highest-scoring pair (leftmost on ties) is popped and either
merged or permanently skipped.
"""

import heapq
from functools import lru_cache
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
from sentencepiece import SentencePieceProcessor

from turnwise.llm.arrays import mix64

SPACE_MARK = "\u2581"
NO_PIECE, MERGED_AWAY = -1, -2

_WIDTHS = (1, 3, 5, 8, 11, 16, 64)
_POSITION_BITS = 6
_NO_MERGE = np.int32(1 << 30)
_PROBE_TEXT = " Ｔwo  spaces,\ta ﬁ and\n12 \U000e0041 "


class PieceTable:
    """Vocabulary and merge lookup tables for a SentencePiece model."""

    def __init__(self, model: bytes):
        processor = SentencePieceProcessor(model_proto=model)
        self.size = processor.get_piece_size()
        self.byte_ids = np.array(
            [processor.piece_to_id(f"<0x{n:02X}>") for n in range(256)]
        )
        if processor.decode(processor.encode(_PROBE_TEXT)) != _PROBE_TEXT:
            raise ValueError(
                "a lossless model has byte fallback and does not normalise text"
            )
        self.prefix = (
            " " if processor.encode("a", out_type=str)[0][0] == SPACE_MARK else ""
        )

        special_checks = (processor.is_byte, processor.is_control, processor.is_unknown)
        ids = {
            processor.id_to_piece(piece_id).replace(SPACE_MARK, " "): piece_id
            for piece_id in range(self.size)
            if not any(is_special(piece_id) for is_special in special_checks)
        }
        id_to_bytes = {piece_id: piece.encode() for piece, piece_id in ids.items()}
        id_to_bytes |= {
            piece_id: bytes([byte])
            for byte, piece_id in enumerate(self.byte_ids.tolist())
        }
        self.spellings = pa.array(
            [id_to_bytes.get(piece_id, b"") for piece_id in range(self.size)]
        )

        self.of_character = np.full(0x110000, NO_PIECE, np.int32)
        self.merges: dict[tuple[int, int], int] = {}
        for piece, piece_id in ids.items():
            if len(piece) == 1:
                self.of_character[ord(piece)] = piece_id
            for split in range(1, len(piece)):
                if piece[split - 1] in ids and piece[split] in ids:
                    self.merges.setdefault(
                        (ids[piece[split - 1]], ids[piece[split]]), NO_PIECE
                    )
                if piece[:split] in ids and piece[split:] in ids:
                    self.merges[ids[piece[:split]], ids[piece[split:]]] = piece_id
        self._pairs = pd.Index(self._pair_key(*np.array(list(self.merges)).T))
        self._merged = np.array([*self.merges.values(), NO_PIECE], np.int32)

        scores = np.array(
            [processor.get_score(piece_id) for piece_id in range(self.size)]
        )
        ranks = np.unique(-scores, return_inverse=True)[1]
        self.priorities = np.append(ranks << _POSITION_BITS, _NO_MERGE).astype(np.int32)

    def look_up(
        self, left: np.ndarray, right: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each pair's merged piece id, and whether the two are adjacent within any piece."""
        pair_indices = self._pairs.get_indexer(self._pair_key(left, right))
        return self._merged[pair_indices], pair_indices >= 0

    def _pair_key(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return left * np.int64(self.size + 1) + right


@lru_cache(maxsize=1)
def piece_table(model: bytes) -> PieceTable:
    """Return the ``PieceTable`` for a serialised model, cached per process."""
    return PieceTable(model)


class MergeAgenda:
    """Applies BPE merges to a batch of ``symbols`` in place.

    ``keys`` holds a random dropout key per symbol, used when it is the left side of a merge.

    The batch is split into segments (mostly words) at boundaries that no piece can span. Segments
    are independent, so short ones are merged in vectorised groups and each long one uses a heap.
    """

    def __init__(
        self, table: PieceTable, symbols: np.ndarray, keys: np.ndarray, dropout: float
    ):
        self._table = table
        self._symbols = symbols
        self._keys = keys
        self._odds = round(dropout * 2**32)
        self._next = np.arange(1, len(symbols) + 1)
        self._previous = np.arange(-1, len(symbols))
        self._candidates, self._joinable = table.look_up(symbols, np.roll(symbols, -1))
        self.skips = np.zeros(len(symbols), np.int32)

    def run(self, text_bounds: np.ndarray) -> None:
        """Merge all segments, counting each symbol's skipped merges in ``skips``."""
        is_boundary = np.append(True, ~self._joinable)
        is_boundary[text_bounds] = True
        bounds = np.flatnonzero(is_boundary)
        starts = bounds[:-1]
        ends = bounds[1:]
        lengths = np.diff(bounds)
        for prev_width, width in pairwise(_WIDTHS):
            in_bucket = (lengths > prev_width) & (lengths <= width)
            self._side_by_side(starts[in_bucket], ends[in_bucket], width)
        for segment in np.flatnonzero(lengths > _WIDTHS[-1]):
            self._with_heap(int(starts[segment]), int(ends[segment]))

    def _is_skipped(
        self, keys: np.ndarray | int, multipliers: np.ndarray | int
    ) -> np.ndarray | bool:
        """Decide dropout with a multiply-shift hash; arrays and scalars give identical results."""
        return (keys * multipliers & 0xFFFF_FFFF_FFFF_FFFF) >> 32 < self._odds

    def _side_by_side(self, starts: np.ndarray, ends: np.ndarray, width: int) -> None:
        """Merge segments of at most ``width`` symbols using vectorised operations.

        Each column of ``agenda`` is a segment. Each entry packs a priority with its row index.
        """
        table = self._table
        symbols = self._symbols
        multipliers = _hash_multipliers(self._table.size)
        rows = np.arange(width, dtype=np.int32)[:, None]
        entries = (
            table.priorities[self._candidates.take(starts + rows, mode="clip")] + rows
        )
        agenda = np.where(rows < ends - starts - 1, entries, _NO_MERGE)

        def enqueue_pairs(
            columns: np.ndarray, left: np.ndarray, right: np.ndarray
        ) -> None:
            self._candidates[left] = pieces = table.look_up(
                symbols[left], symbols[right]
            )[0]
            row = left - starts[columns]
            agenda[row, columns] = table.priorities[pieces] + row

        while len(starts):
            best = agenda.min(axis=0)
            columns = np.flatnonzero(best < _NO_MERGE)
            if 2 * len(columns) <= len(starts):
                agenda, starts, ends = (
                    agenda.take(columns, axis=1),
                    starts[columns],
                    ends[columns],
                )
                best, columns = best[columns], np.arange(len(columns))
            row = best[columns] & ((1 << _POSITION_BITS) - 1)
            agenda[row, columns] = _NO_MERGE
            left = starts[columns] + row
            skipped = self._is_skipped(
                self._keys[left], multipliers[self._candidates[left]]
            )
            self.skips[left[skipped]] += 1
            columns, left = columns[~skipped], left[~skipped]

            segment_starts, right = starts[columns], self._next[left]
            next_right = self._next[right]
            symbols[left], symbols[right] = self._candidates[left], MERGED_AWAY
            self._next[left], self._previous[next_right] = next_right, left
            agenda[right - segment_starts, columns] = _NO_MERGE
            in_bounds = np.flatnonzero(next_right < ends[columns])
            enqueue_pairs(columns[in_bounds], left[in_bounds], next_right[in_bounds])
            in_bounds = np.flatnonzero(left > segment_starts)
            enqueue_pairs(
                columns[in_bounds], self._previous[left[in_bounds]], left[in_bounds]
            )

    def _with_heap(self, start: int, end: int) -> None:
        table = self._table
        multipliers = _hash_multipliers(self._table.size)
        symbols = self._symbols[start:end].tolist()
        keys = self._keys[start:end]
        next_index = list(range(1, len(symbols) + 1))
        prev_index = list(range(-1, len(symbols)))
        agenda = []

        def enqueue_pair(left: int) -> None:
            if left >= 0 and (right := next_index[left]) < len(symbols):
                pair = symbols[left], symbols[right]
                if (piece := table.merges.get(pair, NO_PIECE)) != NO_PIECE:
                    heapq.heappush(
                        agenda, (table.priorities.item(piece), left, right, pair)
                    )

        for position in range(len(symbols)):
            enqueue_pair(position)
        while agenda:
            _, left, right, pair = heapq.heappop(agenda)
            if (symbols[left], symbols[right]) != pair:
                continue
            if self._is_skipped(keys.item(left), multipliers.item(table.merges[pair])):
                self.skips[start + left] += 1
                continue
            symbols[left], symbols[right] = table.merges[pair], MERGED_AWAY
            next_index[left] = next_index[right]
            prev_index[next_index[left]] = left
            enqueue_pair(left)
            enqueue_pair(prev_index[left])
        self._symbols[start:end] = symbols


@lru_cache(maxsize=1)
def _hash_multipliers(count: int) -> np.ndarray:
    """Return a pseudo-random odd multiplier for each piece."""
    return mix64(np.arange(1, count + 1, dtype=np.uint64)) | 1
