"""Exact top-k inner product search using the threshold algorithm of Fagin, Lotem and Naor (2001).

Every shard sorts its vectors along each dimension. A search scans each sorted list, descending for
a positive query component and ascending for a negative one, and scores every vector it encounters.
The values at the current depth give an upper bound on the score of any unseen vector, so a query
terminates once that threshold can't beat its k-th result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame

from newsieve.llm.vector_grid import GridConfig, VectorBatch, is_finite, search_grid

_QUERY_BATCH_SIZE = 64


def exact_top_k(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 20,
    scale: int = 64,
    grid: GridConfig = GridConfig(),
) -> DataFrame:
    """Return the `k` highest integer inner products for each query, or all if there are fewer.

    Each component x is quantised to floor(`scale` * x). Ties are broken by the smaller ``vec_id``,
    and a query never matches its own id. Null vectors and those with null or non-finite components
    are ignored; zero and empty vectors are included. Scores are clamped to the int64 range. The
    result is empty if there are no vectors or no queries. See `search_grid` for the output columns
    and the handling of duplicate and missing ids.
    """

    def search_shard(
        shard: VectorBatch, query_block: VectorBatch
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        matrix, query_matrix = _quantize(shard.matrix, query_block.matrix, scale)
        index = SortedLists(VectorBatch(shard.ids, matrix))
        for start in range(0, len(query_matrix), _QUERY_BATCH_SIZE):
            batch = slice(start, start + _QUERY_BATCH_SIZE)
            yield from index.top_k(
                VectorBatch(query_block.ids[batch], query_matrix[batch]), k
            )

    return search_grid(vectors, queries, is_finite, search_shard, "long", k, grid)


class SortedLists:
    """An index of integer vectors, one sorted list per dimension. `n_scored` counts random accesses."""

    def __init__(self, vectors: VectorBatch):
        self._vectors = vectors
        self._rows = np.argsort(np.ascontiguousarray(vectors.matrix.T), axis=1)
        self._values = np.take_along_axis(vectors.matrix.T, self._rows, axis=1)
        self.n_scored = 0

    def top_k(
        self, queries: VectorBatch, k: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the top rows and their scores for each query in a small batch, using a shared scan.

        Each result is packed into one sort key, score * n - row, which also breaks ties. Row order
        is scanned as one more sorted list, so the threshold covers the tie-breaker as well.
        """
        n = len(self._vectors.ids)
        top_keys = np.full((len(queries.ids), k), -np.inf, queries.matrix.dtype)
        active = np.arange(len(top_keys))
        seen = np.zeros(n, bool)
        depth = 0
        while len(active) and not seen.all():
            weights = queries.matrix[active]
            next_depth = min(depth + depth // 2 + 1, n)
            is_candidate = np.zeros(n, bool)
            is_candidate[
                self._rows[(weights > 0).any(axis=0), n - next_depth : n - depth]
            ] = True
            is_candidate[self._rows[(weights < 0).any(axis=0), depth:next_depth]] = True
            is_candidate[depth:next_depth] = True
            rows = np.flatnonzero(is_candidate & ~seen)
            depth = next_depth
            seen[rows] = True

            sort_keys = (
                _clip_to_int64(weights @ self._vectors.matrix[rows].T) * n - rows
            )
            sort_keys[queries.ids[active, None] == self._vectors.ids[rows]] = -np.inf
            top_keys[active] = np.partition(
                np.hstack([sort_keys, top_keys[active]]), -k, axis=1
            )[:, -k:]
            self.n_scored += sort_keys.size

            upper = self._values[:, n - depth]
            lower = self._values[:, depth - 1]
            threshold = _clip_to_int64(
                np.maximum(weights, 0) @ upper + np.minimum(weights, 0) @ lower
            )
            active = active[top_keys[active].min(axis=1) < threshold * n - depth]

        for sort_keys in top_keys:
            valid_keys = sort_keys[sort_keys > -np.inf]
            yield (-valid_keys % n).astype(np.int64), (-(-valid_keys // n)).astype(
                np.int64
            )


def _quantize(matrix: np.ndarray, queries: np.ndarray, scale: int) -> list[np.ndarray]:
    """Quantise to integers, stored as doubles if all results stay exact, else as Python ints."""
    quantized = [
        np.nan_to_num(np.floor(scale * values)) for values in (matrix, queries)
    ]
    max_abs = [int(np.abs(values).max(initial=1)) for values in quantized]
    if (max_abs[0] * max_abs[1] * matrix.shape[1] + 1) * len(matrix) < 2**53:
        return quantized
    return [np.frompyfunc(int, 1, 1)(values) for values in quantized]


def _clip_to_int64(scores: np.ndarray) -> np.ndarray:
    return np.clip(scores, -(2**63), 2**63 - 1) if scores.dtype == object else scores
