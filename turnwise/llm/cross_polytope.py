"""Cross-polytope locality-sensitive hashing (LSH) of vectors, with multiprobe.

Based on Andoni et al., "Practical and Optimal LSH for Angular Distance" (2015). Each vector is
L2-normalised, pseudo-randomly rotated by three rounds of random sign flips and a Hadamard
transform, and assigned to the nearest signed axis. Several such hashes are concatenated to form
its bucket id in one hash table.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

_ROUNDS = 3


@dataclass(frozen=True)
class CrossPolytopeHash:
    """Cross-polytope LSH with ``tables`` hash tables of ``2**bits`` buckets each.

    The vector size, ``dimensions``, must be a power of two. Bucket ids are unique across tables.
    """

    dimensions: int
    bits: int
    tables: int
    seed: int

    def buckets(self, vectors: np.ndarray) -> np.ndarray:
        """Return each vector's bucket id in each table."""
        buckets = np.tile(np.arange(self.tables), (len(vectors), 1))
        for table in range(self.tables):
            for cosines in self._nearness(vectors, table):
                buckets[:, table] = buckets[:, table] * cosines.shape[
                    1
                ] + cosines.argmax(axis=1)
        return buckets

    def probes(self, vectors: np.ndarray, count: int) -> np.ndarray:
        """Return the top ``count`` buckets to probe per vector and table, lowest cost first.

        The cost of an axis is the squared difference between its cosine similarity and that of the
        nearest axis. The cost of a bucket is the sum over its axes.
        """
        table_probes = []
        for table in range(self.tables):
            buckets = np.full((len(vectors), 1), table)
            costs = np.zeros((len(vectors), 1))
            for cosines in self._nearness(vectors, table):
                axis_costs = (cosines.max(axis=1, keepdims=True) - cosines) ** 2
                costs = (costs[:, :, None] + axis_costs[:, None, :]).reshape(
                    len(vectors), -1
                )
                best = np.argsort(costs, axis=1, kind="stable")[:, :count]
                prefix_indices, axes = np.divmod(best, cosines.shape[1])
                buckets = (
                    np.take_along_axis(buckets, prefix_indices, 1) * cosines.shape[1]
                    + axes
                )
                costs = np.take_along_axis(costs, best, 1)
            table_probes.append(buckets)
        return np.stack(table_probes, axis=1)

    def _nearness(self, vectors: np.ndarray, table: int) -> Iterator[np.ndarray]:
        """Yield each vector's cosine similarity to every signed axis, per polytope of a table."""
        unit_vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)
        unit_vectors /= np.linalg.norm(unit_vectors, axis=1, keepdims=True)
        rng = np.random.RandomState([self.seed, table])
        bits_per_polytope = self.dimensions.bit_length()
        for bit_offset in range(0, self.bits, bits_per_polytope):
            rotated = np.array(unit_vectors.T, np.float32, order="C")
            for signs in rng.choice(np.float32([-1, 1]), (_ROUNDS, self.dimensions, 1)):
                rotated = hadamard(rotated * signs)
            axes = rotated[
                : 1 << (min(bits_per_polytope, self.bits - bit_offset) - 1)
            ].T
            yield np.hstack([axes, -axes])


def hadamard(columns: np.ndarray) -> np.ndarray:
    """Apply the orthonormal fast Walsh-Hadamard transform to each column."""
    n_rows, n_cols = columns.shape
    for level in range(n_rows.bit_length() - 1):
        halves = columns.reshape(n_rows >> (level + 1), 2, n_cols << level)
        columns = np.stack(
            [halves[:, 0] + halves[:, 1], halves[:, 0] - halves[:, 1]], axis=1
        )
    return columns.reshape(n_rows, n_cols) * n_rows**-0.5
