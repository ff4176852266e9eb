"""Voronoi partitioning around pivots, and exact top-k inner product search within a block.

Inner product search reduces to nearest neighbor search on a unit sphere (Neyshabur and Srebro,
2015): candidates are divided by their maximum norm and padded to unit length in an extra dimension,
and queries are normalized. The closer a candidate is to a query, the greater their inner product.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

MAX_MATRIX_ELEMENTS = 2**21
# Integer sums below this limit are exact as doubles, which make matrix multiplication much faster.
EXACT_DOUBLE_LIMIT = 2.0**52


@dataclass(frozen=True)
class SphereProjection:
    """Projects integer vectors (size <= ``dimensions``, norm <= ``radius``) onto a unit sphere."""

    dimensions: int
    radius: float

    def points(self, vectors: pa.Array, as_queries: bool) -> np.ndarray:
        rows = matrix(vectors, self.dimensions + 1).astype(float)
        norms = np.linalg.norm(rows, axis=1, keepdims=True)
        # Nonzero integer vectors have norm >= 1, so clamping only prevents division by zero.
        rows /= np.maximum(norms if as_queries else self.radius, 1)
        if not as_queries:
            rows[:, -1] = np.sqrt(np.maximum(1 - (rows**2).sum(axis=1), 0))
        return rows


def matrix(vectors: pa.Array | pa.ChunkedArray, dimensions: int) -> np.ndarray:
    """Stack vectors as the rows of a zero-padded matrix."""
    lengths = np.asarray(pc.list_value_length(vectors))
    rows = np.zeros((len(vectors), dimensions), np.int64)
    rows[np.arange(dimensions) < lengths[:, None]] = np.asarray(
        pc.list_flatten(vectors)
    )
    return rows


def compute_pivot_distances(points: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """Compute the Euclidean distance from every point to every pivot."""
    sq_dists = (
        (points**2).sum(axis=1)[:, None]
        + (pivots**2).sum(axis=1)
        - 2 * points @ pivots.T
    )
    return np.sqrt(np.maximum(sq_dists, 0))


def nearest_pivots(to_pivots: np.ndarray) -> pa.Array:
    """Return each point's Voronoi ``cell`` and its ``distance`` to that cell's pivot."""
    columns = [to_pivots.argmin(axis=1).astype(np.int32), to_pivots.min(axis=1)]
    return pa.StructArray.from_arrays(columns, ["cell", "distance"])


def groups_in_reach(
    to_pivots: np.ndarray, reach: np.ndarray, groups: np.ndarray
) -> pa.Array:
    """For each point, return the ``groups`` of cells whose pivot is within distance ``reach``."""
    membership = (groups[:, None] == np.arange(groups.max() + 1)).astype(np.float32)
    in_range = (to_pivots <= reach).astype(np.float32) @ membership > 0
    offsets = np.r_[0, np.cumsum(in_range.sum(axis=1))].astype(np.int32)
    return pa.ListArray.from_arrays(offsets, in_range.nonzero()[1].astype(np.int32))


def best_in_block(
    queries: pa.Table, block: pa.Table, k: int, dimensions: int
) -> pa.Table:
    """Return each query's top ``k`` vectors in a block, excluding itself; lower ids win ties."""
    block = block.sort_by("vec_id")
    query_ids = queries["vec_id"].to_numpy()
    candidate_ids = block["vec_id"].to_numpy()
    left, right = matrix(queries["vector"], dimensions), matrix(
        block["vector"], dimensions
    )
    max_norms = [
        np.linalg.norm(vectors, axis=1).max(initial=0) for vectors in (left, right)
    ]
    if max_norms[0] * max_norms[1] < EXACT_DOUBLE_LIMIT:
        left, right = left.astype(float), right.astype(float)

    results = [np.empty((3, 0), np.int64)]
    k = min(k, len(candidate_ids))
    batch_size = max(1, MAX_MATRIX_ELEMENTS // max(1, len(candidate_ids)))
    for start in range(0, len(left) if k else 0, batch_size):
        batch_query_ids = query_ids[start : start + batch_size]
        scores = (left[start : start + batch_size] @ right.T).astype(np.int64)
        is_self = batch_query_ids[:, None] == candidate_ids
        scores[is_self] = np.iinfo(np.int64).min
        cutoff = np.partition(scores, -k, axis=1)[:, [-k]]
        above, tied = scores > cutoff, scores == cutoff
        max_ties = k - above.sum(axis=1, keepdims=True)
        rows, columns = (
            (above | tied & (tied.cumsum(axis=1) <= max_ties)) & ~is_self
        ).nonzero()
        results.append(
            np.stack(
                [batch_query_ids[rows], candidate_ids[columns], scores[rows, columns]]
            )
        )
    return pa.table(
        list(np.concatenate(results, axis=1)), ["query_id", "vec_id", "score"]
    )
