"""A bulk-loaded R-tree over count vectors, with batched search.

Each set's tokens are hashed into buckets, and the per-bucket counts form its coordinates. The sum
of the element-wise minima of two vectors is an upper bound on the size of the sets' intersection.
The upper corner of a node's bounding box gives that bound for every set in its subtree.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction
from typing import NamedTuple

import numpy as np

FANOUT = 8
_VISITS_PER_BATCH = 2**14


class BoundingBoxes(NamedTuple):
    """Bounding boxes, one per array row. Only the bounds needed for search are stored.

    ``counts`` are stored as single bytes, with any excess in an extra coordinate, ``overflow``.
    ``reach`` is the maximum size of a matching set. Sets are compared only if they are in the same
    tile and in different components.
    """

    counts: np.ndarray
    overflow: np.ndarray
    reach: np.ndarray
    last_tile: np.ndarray
    last_component: np.ndarray
    size: np.ndarray
    tile: np.ndarray
    component: np.ndarray

    @classmethod
    def of_points(
        cls,
        counts: np.ndarray,
        size: np.ndarray,
        reach: np.ndarray,
        tile: np.ndarray,
        component: np.ndarray,
    ) -> BoundingBoxes:
        """Create a zero-extent bounding box for each set."""
        overflow = size - counts.sum(axis=1, dtype=np.int64)
        return cls(counts, overflow, reach, tile, component, size, tile, component)

    def take(self, indices: np.ndarray) -> BoundingBoxes:
        """Return the boxes at the given indices."""
        return BoundingBoxes(*(bound[indices] for bound in self))

    def parents(self) -> BoundingBoxes:
        """Return the enclosing box for each group of ``FANOUT`` consecutive boxes."""
        offsets = np.arange(0, len(self.size), FANOUT)
        children = np.minimum(offsets[:, None] + np.arange(FANOUT), len(self.size) - 1)
        *upper_bounds, size, tile, component = self.take(children)
        return BoundingBoxes(
            *(bound.max(axis=1) for bound in upper_bounds),
            *(bound.min(axis=1) for bound in (size, tile, component)),
        )


class RTree:
    """An R-tree built bottom-up from points sorted by tile, component and size."""

    def __init__(self, points: BoundingBoxes):
        self.order = np.lexsort(
            (points.size, _label_large_components(points.component), points.tile)
        )
        self.levels = [points.take(self.order)]
        while len(self.levels[-1].size) > 1:
            self.levels.append(self.levels[-1].parents())

    def search(
        self, probes: BoundingBoxes, threshold: Fraction
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield probe and point indices of pairs whose Jaccard similarity may meet ``threshold``."""
        all_probe_idx = np.arange(len(probes.size))
        stack = [(len(self.levels) - 1, all_probe_idx, np.zeros_like(all_probe_idx))]
        while stack:
            level, probe_idx, node_idx = stack.pop()
            if len(probe_idx) > _VISITS_PER_BATCH:
                stack.append(
                    (level, probe_idx[_VISITS_PER_BATCH:], node_idx[_VISITS_PER_BATCH:])
                )
                probe_idx = probe_idx[:_VISITS_PER_BATCH]
                node_idx = node_idx[:_VISITS_PER_BATCH]
            probe_idx, node_idx = _prune_visits(
                probes, probe_idx, self.levels[level], node_idx, threshold
            )
            if level == 0:
                yield probe_idx, self.order[node_idx]
            elif len(probe_idx):
                children = node_idx[:, None] * FANOUT + np.arange(FANOUT)
                stack.append(
                    (level - 1, np.repeat(probe_idx, FANOUT), children.ravel())
                )


def _label_large_components(component: np.ndarray) -> np.ndarray:
    """Label each point by component, using -1 for components with fewer than ``FANOUT`` members."""
    _, labels, n_members = np.unique(component, return_inverse=True, return_counts=True)
    return np.where(n_members[labels] >= FANOUT, labels, -1)


def _prune_visits(
    probes: BoundingBoxes,
    probe_idx: np.ndarray,
    boxes: BoundingBoxes,
    node_idx: np.ndarray,
    threshold: Fraction,
) -> tuple[np.ndarray, np.ndarray]:
    """Return only the (probe, node) pairs where the node may contain a match."""
    in_bounds = node_idx < len(boxes.size)
    probe_idx = probe_idx[in_bounds]
    node_idx = node_idx[in_bounds]
    tile = probes.tile[probe_idx]
    component = probes.component[probe_idx]
    eligible = (
        (boxes.tile[node_idx] <= tile)
        & (tile <= boxes.last_tile[node_idx])
        & (
            (boxes.component[node_idx] != component)
            | (boxes.last_component[node_idx] != component)
        )
        & (boxes.size[node_idx] <= probes.reach[probe_idx])
        & (probes.size[probe_idx] <= boxes.reach[node_idx])
    )
    probe_idx = probe_idx[eligible]
    node_idx = node_idx[eligible]

    max_overlap = np.minimum(probes.counts[probe_idx], boxes.counts[node_idx]).sum(
        axis=1, dtype=np.int64
    )
    max_overlap += np.minimum(probes.overflow[probe_idx], boxes.overflow[node_idx])
    min_union = probes.size[probe_idx] + np.maximum(
        boxes.size[node_idx] - max_overlap, 0
    )
    is_candidate = (
        max_overlap * threshold.denominator >= min_union * threshold.numerator
    )
    return probe_idx[is_candidate], node_idx[is_candidate]
