"""An LSH forest over one shard of vectors, with batched top-k search.

Each prefix tree is stored as a sorted array of long random-hyperplane hashes, so hashes that share
a prefix are contiguous. Everything in this module runs within a single task.
"""

from __future__ import annotations

import io
from dataclasses import dataclass

import numpy as np

from newsieve.llm.arrays import lengths_to_bounds, run_start_mask, concat_ranges

HASH_BITS = 48

_QUERY_BATCH_SIZE = 64
_MATCH_DTYPE = np.dtype([("query", "i8"), ("entry", "i8"), ("score", "f8")])

# A matrix product rounds differently from the final sum, so borderline candidates are rescored.
_EPSILON = 1e-12


@dataclass(frozen=True)
class QueryBatch:
    """A batch of queries, each with one hash per tree.

    A query matches vectors that share a hash prefix of `depths` bits with it in any tree and score
    at least `floors`.
    """

    ids: np.ndarray
    matrix: np.ndarray
    strings: np.ndarray
    depths: np.ndarray
    floors: np.ndarray


@dataclass(frozen=True)
class SearchResult:
    """The top matches by query index, and the prefix depth searched for each query."""

    queries: np.ndarray
    ids: np.ndarray
    scores: np.ndarray
    depths: np.ndarray


def hash_strings(points: np.ndarray, n_trees: int, seed: int) -> np.ndarray:
    """Return a hash for each tree and point, with one sign bit per random hyperplane."""
    rng = np.random.default_rng(seed)
    points = points.astype(np.float32)
    hashes = np.empty((n_trees, len(points)), np.int64)
    hash_bytes = np.zeros((len(points), 8), np.uint8)
    for tree_hashes in hashes:
        planes = rng.standard_normal((points.shape[1], HASH_BITS), np.float32)
        hash_bytes[:, -HASH_BITS // 8 :] = np.packbits(points @ planes > 0, axis=1)
        tree_hashes[:] = hash_bytes.view(">i8")[:, 0]
    return hashes


@dataclass(frozen=True)
class LshForest:
    """An index of deduplicated vectors; row `r` has the sorted ids ``ids[bounds[r]:bounds[r + 1]]``.

    For each tree, `strings` holds the sorted hashes and `rows` the corresponding row indices.
    """

    matrix: np.ndarray
    ids: np.ndarray
    bounds: np.ndarray
    strings: np.ndarray
    rows: np.ndarray

    @classmethod
    def build(
        cls, ids: np.ndarray, matrix: np.ndarray, radius: float, n_trees: int, seed: int
    ) -> LshForest:
        """Build the index from vectors whose norms are at most `radius`."""
        row_bytes = matrix.view(f"V{matrix[0].nbytes}")[:, 0]
        _, first_indices, inverse, counts = np.unique(row_bytes, True, True, True)
        matrix = matrix[first_indices]
        # An extra dimension gives all vectors the same norm, so ranking by angle matches inner product.
        extra_dim = np.sqrt(
            (1 - ((matrix / radius) ** 2).sum(axis=1, keepdims=True)).clip(0)
        )
        hashes = hash_strings(np.hstack([matrix / radius, extra_dim]), n_trees, seed)
        rows = np.argsort(hashes).astype(np.int32)
        hashes = np.take_along_axis(hashes, rows, 1)
        return cls(
            matrix,
            ids[np.lexsort((ids, inverse))],
            lengths_to_bounds(counts),
            hashes,
            rows,
        )

    @classmethod
    def from_bytes(cls, data: bytes) -> LshForest:
        """Deserialize a forest written by `to_bytes`."""
        return cls(**np.load(io.BytesIO(data)))

    def to_bytes(self) -> bytes:
        """Serialize all arrays in NumPy's ``.npz`` format."""
        np.savez(buffer := io.BytesIO(), **vars(self))
        return buffer.getvalue()

    def search(self, queries: QueryBatch, k: int) -> SearchResult:
        """Return each query's top `k` candidates, excluding its own id. Ties go to the smaller id.

        The search depth is capped at the result of `descend`. Only LSH candidates can be returned.
        Scores are summed from left to right, so equal vectors get identical scores in all shards.
        """
        depths = np.minimum(queries.depths, self.descend(queries.strings))
        min_scores = queries.floors.copy()
        top_k = np.empty(0, _MATCH_DTYPE)
        pending = []
        max_norm = np.linalg.norm(self.matrix, axis=1).max()
        tolerance = _EPSILON * max_norm * np.linalg.norm(queries.matrix, axis=1)
        lows, highs = self._ranges(queries.strings, depths)
        # At depth 0 all trees contain the same rows, so only the first is scanned.
        highs[1:, depths == 0] = 0
        for tree_number, (rows, low, high) in enumerate(zip(self.rows, lows, highs), 1):
            query_idx, row_idx = self._contenders(
                queries.matrix, rows, low, high, min_scores - tolerance
            )
            pending.append(query_idx * len(self.matrix) + row_idx)
            # Defer ranking until the pending candidates are comparable in number to the top-k results.
            if tree_number == len(self.rows) or sum(map(len, pending)) >= 2 * k * len(
                min_scores
            ):
                pairs = np.divmod(np.unique(np.concatenate(pending)), len(self.matrix))
                pending = []
                top_k, rank = self._best(
                    np.append(top_k, self._matches(queries, *pairs, k)), k
                )
                np.maximum.at(
                    min_scores, top_k["query"][rank == k], top_k["score"][rank == k]
                )
        return SearchResult(
            top_k["query"], self.ids[top_k["entry"]], top_k["score"], depths
        )

    def descend(self, hashes: np.ndarray) -> np.ndarray:
        """Return each query's longest common prefix with any row in any tree, in bits."""
        min_xor = np.full(hashes.shape[1], 2**HASH_BITS - 1)
        for tree, query_hashes in zip(self.strings, hashes):
            positions = np.searchsorted(tree, query_hashes)
            adjacent_hashes = tree.take([positions - 1, positions], mode="clip")
            min_xor = np.minimum(min_xor, (adjacent_hashes ^ query_hashes).min(axis=0))
        return HASH_BITS - np.frexp(min_xor)[1]

    def count_candidates(self, hashes: np.ndarray, depths: np.ndarray) -> int:
        """Return the number of distinct candidate rows at the given depths, summed over queries."""
        lows, highs = self._ranges(hashes, depths)
        tree_offsets = np.arange(len(self.rows)) * len(self.matrix)
        candidates = (
            self.rows.take(concat_ranges(tree_offsets + lo, hi - lo))
            for lo, hi in zip(lows.T, highs.T)
        )
        return sum(np.count_nonzero(np.bincount(rows)) for rows in candidates)

    def _ranges(self, hashes: np.ndarray, depths: np.ndarray) -> np.ndarray:
        """Return the start and end positions of the hashes sharing each query's prefix, per tree."""
        span = 1 << (HASH_BITS - depths)
        ranges = [
            np.searchsorted(tree, [prefix, prefix + span])
            for tree, prefix in zip(self.strings, hashes & -span)
        ]
        return np.stack(ranges, axis=1)

    def _contenders(
        self,
        query_matrix: np.ndarray,
        rows: np.ndarray,
        low: np.ndarray,
        high: np.ndarray,
        min_scores: np.ndarray,
    ) -> np.ndarray:
        """Return one tree's (query, row) pairs that are in range and score at least `min_scores`.

        Queries with adjacent prefixes have mostly overlapping ranges, so they share a matrix product.
        """
        order = np.argsort(low, kind="stable")
        order = order[high[order] > low[order]]
        pairs = [np.empty((2, 0), np.int64)]
        for start in range(0, len(order), _QUERY_BATCH_SIZE):
            batch = order[start : start + _QUERY_BATCH_SIZE]
            ends = np.maximum.accumulate(high[batch])
            starts = np.maximum(low[batch], np.append(0, ends[:-1]))
            positions = concat_ranges(starts, ends - starts)
            scores = query_matrix[batch] @ self.matrix.take(rows[positions], axis=0).T
            query_idx, pos = np.divmod(
                np.flatnonzero(scores >= min_scores[batch, None]), len(positions)
            )
            query_idx, pos = batch[query_idx], positions[pos]
            in_range = (low[query_idx] <= pos) & (pos < high[query_idx])
            pairs.append(np.stack([query_idx[in_range], rows[pos[in_range]]]))
        return np.hstack(pairs)

    def _matches(
        self, queries: QueryBatch, query_idx: np.ndarray, row_idx: np.ndarray, k: int
    ) -> np.ndarray:
        """Compute exact scores for pairs, and expand each row to the ids that could make the top `k`."""
        scores = np.zeros(len(row_idx))
        for query_values, stored_values in zip(queries.matrix.T, self.matrix.T):
            scores += query_values[query_idx] * stored_values[row_idx]
        max_id_repeats = np.diff(
            np.flatnonzero(np.append(run_start_mask(self.ids), True))
        ).max()
        counts = np.minimum(
            self.bounds[row_idx + 1] - self.bounds[row_idx], k + max_id_repeats
        )
        matches = np.empty(counts.sum(), _MATCH_DTYPE)
        matches["query"], matches["score"] = np.repeat(query_idx, counts), np.repeat(
            scores, counts
        )
        matches["entry"] = concat_ranges(self.bounds[row_idx], counts)
        return matches[self.ids[matches["entry"]] != queries.ids[matches["query"]]]

    def _best(self, matches: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        query_idx = matches["query"]
        entry_idx = matches["entry"]
        matches = matches[
            np.lexsort((entry_idx, self.ids[entry_idx], -matches["score"], query_idx))
        ]
        matches = matches[
            run_start_mask(matches["query"]) | run_start_mask(matches["entry"])
        ]
        rank = (
            1
            + np.arange(len(matches))
            - np.searchsorted(matches["query"], matches["query"])
        )
        return matches[rank <= k], rank[rank <= k]
