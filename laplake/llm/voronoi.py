"""Pivot-based Voronoi partitioning and exact set comparison under the Jaccard distance.

A set's home cell is the cell of its nearest pivot. If x and y are within r of each other and x's
home pivot is p, the triangle inequality puts y at most 2r further from p than from its own pivot.
So y is replicated to every lower-numbered cell within that margin, and each similar pair is
compared exactly once, in the lower-numbered of its two home cells. Sets that are far from all
pivots share a final outlier cell.
"""

from collections.abc import Iterator
from fractions import Fraction

import numpy as np

from laplake.llm.arrays import Ragged, distinct, find_in_sorted, mix64, mark_run_starts

PIVOT_CANDIDATES = 32
LEAF_SETS = 16
# The lower bits of a set's replica mask are reserved for splits made before it reached the task.
_FIRST_LOCAL_MARK = 1 << 40
_LAST_LOCAL_MARK = 1 << 52
_SETS_PER_BLOCK = 512
_ELEMENTS_PER_PRODUCT = 4096
# Added to the replication margin so that rounding errors can only add replicas.
_EPSILON = 1e-9


def intersection_sizes(left: Ragged, right: Ragged) -> np.ndarray:
    """Return the intersection size of every left set with every right set."""
    if left is right:
        sorted_values = np.sort(left.values)
        shared = distinct(sorted_values[~mark_run_starts(sorted_values)])
    else:
        shared = distinct(left.values)
        shared = shared[find_in_sorted(shared, np.sort(right.values))[0]]
    sizes = np.zeros((len(left), len(right)), np.int64)
    for left_matrix, right_matrix in zip(
        _incidence_matrices(left, shared),
        _incidence_matrices(right, shared),
        strict=True,
    ):
        sizes += (left_matrix @ right_matrix.T).astype(np.int64)
    if left is right:
        np.fill_diagonal(sizes, left.lengths)
    return sizes


def compare(
    left: Ragged, right: Ragged, threshold: Fraction
) -> tuple[np.ndarray, np.ndarray]:
    """Return pairwise Jaccard distances between non-empty sets, and a mask of matching pairs.

    The similarity threshold is checked in exact integer arithmetic.
    """
    intersection = intersection_sizes(left, right)
    union = left.lengths[:, None] + right.lengths - intersection
    return (
        1 - intersection / union,
        intersection * threshold.denominator >= union * threshold.numerator,
    )


def choose_pivots(candidates: Ragged, threshold: Fraction) -> np.ndarray:
    """Greedily select indices of candidates that are further apart than the replication margin."""
    distances, _ = compare(candidates, candidates, threshold)
    too_close = distances <= 2 * float(1 - threshold)
    selected = []
    for candidate in range(len(candidates)):
        if not too_close[candidate, selected].any():
            selected.append(candidate)
    return np.array(selected)


def assign_cells(
    distances: np.ndarray, threshold: Fraction
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Assign sets to cells by pivot distance, returning set ids, cell ids and replica flags."""
    radius = float(1 - threshold)
    # The outlier cell acts as a pivot at this distance from every set. Disjoint sets land there.
    outlier_distance = max(radius, 1 - 2 * radius)
    distances = np.column_stack([distances, np.full(len(distances), outlier_distance)])
    home_cells = distances.argmin(axis=1)
    max_distances = (
        np.minimum(distances.min(axis=1) + radius, outlier_distance) + radius + _EPSILON
    )
    is_assigned = (distances <= max_distances[:, None]) & (
        np.arange(distances.shape[1]) <= home_cells[:, None]
    )
    set_ids, cell_ids = np.nonzero(is_assigned)
    return set_ids, cell_ids, cell_ids != home_cells[set_ids]


def find_similar_pairs(
    sets: Ragged,
    replica_masks: np.ndarray,
    threshold: Fraction,
    replica_bit: int = _FIRST_LOCAL_MARK,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield each similar pair whose replica masks share no bit, once, as arrays of row indices."""
    if len(sets) < 2 or np.bitwise_and.reduce(replica_masks):
        return
    if len(sets) > LEAF_SETS and replica_bit < _LAST_LOCAL_MARK:
        permutation = np.argsort(
            mix64(np.arange(len(sets), dtype=np.uint64) + replica_bit)
        )
        candidates = sets.take(permutation[: min(PIVOT_CANDIDATES, len(sets) // 4)])
        pivots = candidates.take(choose_pivots(candidates, threshold))
        distances, _ = compare(sets, pivots, threshold)
        set_ids, cell_ids, is_replica = assign_cells(distances, threshold)
        if (np.bincount(cell_ids) ** 2).sum() < len(sets) ** 2:
            for cell_id in distinct(cell_ids):
                rows = set_ids[cell_ids == cell_id]
                replica_flags = is_replica[cell_ids == cell_id]
                cell_args = (
                    sets.take(rows),
                    replica_masks[rows] | replica_flags * replica_bit,
                )
                for left, right in find_similar_pairs(
                    *cell_args, threshold, replica_bit << 1
                ):
                    yield rows[left], rows[right]
            return
    yield from _compare_pairwise(sets, replica_masks, threshold)


def _compare_pairwise(
    sets: Ragged, replica_masks: np.ndarray, threshold: Fraction
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    order = np.argsort(replica_masks)
    blocks = [
        order[start : start + _SETS_PER_BLOCK]
        for start in range(0, len(sets), _SETS_PER_BLOCK)
    ]
    for block_index, left_rows in enumerate(blocks):
        left_sets = sets.take(left_rows)
        for right_rows in blocks[block_index:]:
            is_candidate = (
                replica_masks[left_rows, None] & replica_masks[right_rows]
            ) == 0
            if right_rows is left_rows:
                is_candidate = np.triu(is_candidate, 1)
            if is_candidate.any():
                right_sets = (
                    left_sets if right_rows is left_rows else sets.take(right_rows)
                )
                left, right = np.nonzero(
                    is_candidate & compare(left_sets, right_sets, threshold)[1]
                )
                yield left_rows[left], right_rows[right]


def _incidence_matrices(sets: Ragged, elements: np.ndarray) -> Iterator[np.ndarray]:
    """Yield the set-by-element incidence matrix in chunks with a bounded number of columns."""
    match_indices, columns = find_in_sorted(sets.values, elements)
    order = np.argsort(columns)
    rows = sets.row_numbers()[match_indices[order]]
    columns = columns[order]
    for start in range(0, len(elements), _ELEMENTS_PER_PRODUCT):
        width = min(_ELEMENTS_PER_PRODUCT, len(elements) - start)
        chunk = slice(*np.searchsorted(columns, [start, start + width]))
        matrix = np.zeros((len(sets), width), np.float32)
        matrix[rows[chunk], columns[chunk] - start] = 1
        yield matrix
