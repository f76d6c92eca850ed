"""Metric-space operations for the Jaccard distance: pivots, Voronoi cells and exact comparison.

All functions operate on the members of a single region, within one task.
"""

from __future__ import annotations

from dataclasses import dataclass
from fractions import Fraction

import numpy as np

from newsieve.llm.arrays import RaggedArray

PIVOT_SAMPLE_SIZE = 24

# A split justifies its replication cost if at most this fraction of the pairs remains to compare.
MAX_SPLIT_PAIR_RATIO = 0.9

_EPSILON = 1e-9
_INCIDENCE_CELLS = 2**22


@dataclass(frozen=True)
class ShingleSets:
    """Sets stored as their full sizes plus the elements that may also occur in other sets."""

    shared: RaggedArray
    sizes: np.ndarray

    @classmethod
    def whole(cls, elements: RaggedArray) -> ShingleSets:
        """Build sets from their complete element lists."""
        return cls(elements, elements.lengths)

    def __len__(self) -> int:
        return len(self.sizes)

    def take(self, indices: np.ndarray) -> ShingleSets:
        """Return the sets at the given indices."""
        return ShingleSets(self.shared.take(indices), self.sizes[indices])


def intersection_sizes(left: RaggedArray, right: RaggedArray) -> np.ndarray:
    """Return the intersection size of each row of `left` with each row of `right`."""
    if left is right:
        return _self_intersection_sizes(left)
    values, col_indices = np.unique(
        np.concatenate([left.values, right.values]), return_inverse=True
    )
    cols_by_side = np.split(col_indices, [len(left.values)])
    in_left, in_right = (
        np.bincount(cols, minlength=len(values)) > 0 for cols in cols_by_side
    )
    max_rows = max(len(left), len(right))
    blocks = (
        _iter_incidence_blocks(rows, cols, in_left & in_right, max_rows)
        for rows, cols in zip((left, right), cols_by_side)
    )
    intersections = np.zeros((len(left), len(right)), np.int64)
    for left_block, right_block in zip(*blocks):
        intersections += (left_block @ right_block.T).astype(np.int64)
    return intersections


def jaccard_distances(left: ShingleSets, right: ShingleSets) -> np.ndarray:
    """Return the pairwise Jaccard distances between `left` and `right`."""
    intersections = intersection_sizes(left.shared, right.shared)
    return 1 - intersections / (left.sizes[:, None] + right.sizes - intersections)


def link_matrix(sets: ShingleSets, threshold: Fraction) -> np.ndarray:
    """Return the adjacency matrix of pairs with a Jaccard similarity of at least `threshold`.

    The comparison uses exact integer arithmetic, and self-pairs are excluded.
    """
    return _meets_threshold(
        intersection_sizes(sets.shared, sets.shared), sets.sizes, threshold
    )


def symmetric_differences(shared: RaggedArray, pivot: np.ndarray) -> RaggedArray:
    """Return the symmetric difference between each row and the pivot."""
    if not len(shared):
        return shared
    return RaggedArray.of(
        [np.setxor1d(row, pivot, assume_unique=True) for row in shared]
    )


def link_matrix_from_differences(
    pivot_diffs: RaggedArray,
    n_shared: np.ndarray,
    sizes: np.ndarray,
    threshold: Fraction,
) -> np.ndarray:
    """Compute `link_matrix` from the sets' `symmetric_differences` with a common pivot.

    Two sets differ in exactly the elements in which their pivot differences do.
    """
    n_differing = np.add.outer(pivot_diffs.lengths, pivot_diffs.lengths)
    n_differing -= 2 * intersection_sizes(pivot_diffs, pivot_diffs)
    return _meets_threshold(
        (np.add.outer(n_shared, n_shared) - n_differing) // 2, sizes, threshold
    )


def choose_pivots(sample: ShingleSets, threshold: Fraction) -> RaggedArray:
    """Cluster a sample and return one pivot per cluster, largest cluster first.

    A pivot consists of the elements found in at least half of its cluster's sets, so it need not be
    a document. A cluster's centre is nearer to its members than they are to each other, and using
    a single pivot per cluster keeps cell boundaries from splitting it.
    """
    in_radius = jaccard_distances(sample, sample) <= _cell_radius(threshold)
    np.fill_diagonal(in_radius, True)
    clusters = []
    pivots = []
    unassigned = np.ones(len(sample), bool)
    while unassigned.any():
        clusters.append(np.flatnonzero(in_radius[unassigned.argmax()] & unassigned))
        unassigned[clusters[-1]] = False
    for cluster in sorted(clusters, key=len, reverse=True):
        elements, counts = np.unique(
            sample.shared.take(cluster).values, return_counts=True
        )
        pivots.append(elements[2 * counts >= len(cluster)])
    return RaggedArray.of(pivots)


def cells(pivot_distances: np.ndarray, threshold: Fraction) -> np.ndarray:
    """Return each set's cell membership mask. Any two linked sets share at least one cell.

    There is one column per pivot, plus a final column for sets that are far from all pivots.
    Given two linked sets, take the one that is nearer to its own pivot. By the triangle inequality,
    the other is at most the link distance (1 - `threshold`) further from that pivot than from its
    own. Each set is therefore assigned to its nearest pivot and replicated to every pivot within
    that margin.
    """
    min_distance = pivot_distances.min(axis=1, keepdims=True)
    radius = _cell_radius(threshold)
    cutoff = np.minimum(min_distance, radius) + float(1 - threshold) + _EPSILON
    return np.hstack([pivot_distances <= cutoff, min_distance > radius])


def is_central(pivot_distance: np.ndarray, threshold: Fraction) -> np.ndarray:
    """Flag sets within half the link distance of a pivot. All such sets are pairwise linked."""
    return pivot_distance < float(1 - threshold) / 2 - _EPSILON


def join(sets: ShingleSets, threshold: Fraction, leaf_size: int) -> np.ndarray:
    """Compute `link_matrix` by recursively splitting into cells while that prunes enough pairs."""
    adjacency = np.zeros((len(sets), len(sets)), bool)
    pending = [np.arange(len(sets))]
    while pending:
        rows = pending.pop()
        region = sets.take(rows)
        pivots = choose_pivots(sets.take(rows[:PIVOT_SAMPLE_SIZE]), threshold)
        pivot_distances = jaccard_distances(region, ShingleSets.whole(pivots))
        partitions = [
            rows[cell] for cell in cells(pivot_distances, threshold).T if cell.sum() > 1
        ]
        n_pairs = sum(len(partition) ** 2 for partition in partitions)
        if len(rows) > leaf_size and n_pairs <= MAX_SPLIT_PAIR_RATIO * len(rows) ** 2:
            pending += partitions
        elif partitions:
            adjacency[np.ix_(rows, rows)] = _resolve_links_with_pivots(
                region, pivot_distances, threshold
            )
    return adjacency


def component_roots(adjacency: np.ndarray) -> np.ndarray:
    """Label each row of a symmetric adjacency matrix with the lowest index in its component."""
    roots = np.full(len(adjacency), -1)
    for row in range(len(adjacency)):
        frontier = [row] if roots[row] < 0 else []
        while len(frontier):
            roots[frontier] = row
            frontier = np.flatnonzero(adjacency[frontier].any(axis=0) & (roots < 0))
    return roots


def _resolve_links_with_pivots(
    sets: ShingleSets, pivot_distances: np.ndarray, threshold: Fraction
) -> np.ndarray:
    """Resolve pairs using triangle-inequality bounds, comparing only undecided sets exactly."""
    own_distances = pivot_distances.min(axis=1)
    cross_distances = pivot_distances[:, pivot_distances.argmin(axis=1)]
    accepted = cross_distances + own_distances < float(1 - threshold) - _EPSILON
    pruned = np.abs(cross_distances - own_distances) > float(1 - threshold) + _EPSILON
    adjacency = accepted | accepted.T
    undecided = ~(adjacency | pruned | pruned.T | np.eye(len(sets), dtype=bool))
    if len(rows := np.flatnonzero(undecided.any(axis=1))):
        adjacency[np.ix_(rows, rows)] = link_matrix(sets.take(rows), threshold)
    np.fill_diagonal(adjacency, False)
    return adjacency


def _meets_threshold(
    intersections: np.ndarray, sizes: np.ndarray, threshold: Fraction
) -> np.ndarray:
    unions = sizes[:, None] + sizes - intersections
    adjacency = threshold.denominator * intersections >= threshold.numerator * unions
    np.fill_diagonal(adjacency, False)
    return adjacency


def _cell_radius(threshold: Fraction) -> float:
    """Return a radius that, with the replication margin, stays below 1 (disjoint sets)."""
    return float(threshold) * 2 / 3


def _self_intersection_sizes(rows: RaggedArray) -> np.ndarray:
    _, col_indices, counts = np.unique(
        rows.values, return_inverse=True, return_counts=True
    )
    intersections = np.zeros((len(rows), len(rows)), np.int64)
    for block in _iter_incidence_blocks(rows, col_indices, counts > 1, len(rows)):
        intersections += (block @ block.T).astype(np.int64)
    np.fill_diagonal(intersections, rows.lengths)
    return intersections


def _iter_incidence_blocks(
    rows: RaggedArray, col_indices: np.ndarray, col_mask: np.ndarray, max_rows: int
):
    """Yield the 0/1 incidence matrix of rows by selected columns, in blocks of bounded size."""
    selected = col_mask[col_indices]
    row_indices = rows.owners[selected]
    col_indices = (np.cumsum(col_mask) - 1)[col_indices[selected]]
    n_columns = int(col_mask.sum())
    width = max(_INCIDENCE_CELLS // max_rows, 1)
    for start in range(0, n_columns, width):
        in_block = (col_indices >= start) & (col_indices < start + width)
        block = np.zeros((len(rows), min(width, n_columns - start)), np.float32)
        block[row_indices[in_block], col_indices[in_block] - start] = 1
        yield block
