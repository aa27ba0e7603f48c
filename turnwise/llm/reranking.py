"""Rerank blocks of candidates by exact Euclidean distance to their queries, within one task."""

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from turnwise.llm.arrays import change_mask, from_list_array, owners, run_bounds
from turnwise.llm.batches import Columns

MATCH_FIELDS = "query_id long, vec_id long, score double"
BLOCK_ELEMENTS = 1 << 21


class Vectors(NamedTuple):
    """Vectors stored as the rows of a matrix, with their ids."""

    ids: np.ndarray
    values: np.ndarray

    @classmethod
    def of(cls, batch: pa.RecordBatch, dimensions: int) -> "Vectors":
        """Read ``vec_id`` and ``embedding``, zero-padding each vector to ``dimensions``."""
        flat_values, bounds = from_list_array(batch["embedding"])
        values = np.zeros((batch.num_rows, dimensions))
        values[np.arange(dimensions) < np.diff(bounds)[:, None]] = (
            flat_values.to_numpy()
        )
        return cls(batch["vec_id"].to_numpy(), values)

    def rows(self, start: int, end: int) -> "Vectors":
        """Return the vectors from ``start`` up to, but not including, ``end``."""
        return Vectors(self.ids[start:end], self.values[start:end])

    def blocks(self, elements_per_row: int) -> Iterator["Vectors"]:
        """Split into blocks sized to the memory budget, given ``elements_per_row`` per vector."""
        block_size = max(BLOCK_ELEMENTS // elements_per_row, 1)
        return (
            self.rows(start, start + block_size)
            for start in range(0, len(self.ids), block_size)
        )


def rerank_candidates(
    block_pairs: Iterable[tuple[Vectors, Vectors]], k: int
) -> Iterator[Columns]:
    """Yield a superset of each query's ``k`` nearest matches among the candidates paired with it.

    Matches from many block pairs are buffered and pruned together to keep the task's output small.
    """
    matches, n_buffered = [], 0
    for queries, candidates in block_pairs:
        for query_block in queries.blocks(candidates.values.size):
            matches.append(_prune_candidates(query_block, candidates, k))
            n_buffered += len(matches[-1][0])
            if n_buffered >= BLOCK_ELEMENTS // 4:
                yield _select_top_k(matches, k)
                matches, n_buffered = [], 0
    if n_buffered:
        yield _select_top_k(matches, k)


def _prune_candidates(
    queries: Vectors, candidates: Vectors, k: int
) -> tuple[np.ndarray, ...]:
    """Prune with one matrix product, allowing for rounding error, then score the rest exactly."""
    sq_norm_sums = (queries.values**2).sum(axis=1)[:, None] + (
        candidates.values**2
    ).sum(axis=1)
    approx_sq_dist = sq_norm_sums - 2 * queries.values @ candidates.values.T
    tolerance = sq_norm_sums * 1e-11
    not_self = queries.ids[:, None] != candidates.ids
    n_duplicate_ids = len(candidates.ids) - len(np.unique(candidates.ids))
    kth = min(k + n_duplicate_ids, len(candidates.ids)) - 1
    thresholds = np.partition(
        np.where(not_self, approx_sq_dist + tolerance, np.inf), kth, axis=1
    )[:, kth, None]
    rows, columns = np.nonzero(not_self & ~(approx_sq_dist - tolerance > thresholds))
    scores = np.sqrt(
        ((queries.values[rows] - candidates.values[columns]) ** 2).sum(axis=1)
    )
    return queries.ids[rows], candidates.ids[columns], scores


def _select_top_k(matches: list[tuple[np.ndarray, ...]], k: int) -> Columns:
    query_ids, candidate_ids, scores = map(np.concatenate, zip(*matches))
    order = np.lexsort((scores, candidate_ids, query_ids))
    order = order[change_mask(query_ids[order], candidate_ids[order])]
    order = order[np.lexsort((scores[order], query_ids[order]))]
    bounds = run_bounds(query_ids[order])
    top_k = order[np.arange(len(order)) - bounds[owners(bounds)] < k]
    return {
        "query_id": query_ids[top_k],
        "vec_id": candidate_ids[top_k],
        "score": scores[top_k],
    }
