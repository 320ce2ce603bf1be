"""A kd-tree with vectorized batch queries."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class _Split:
    """An internal node. Points <= `value` on `axis` belong to `low`. Each child is a split or a leaf ID."""

    axis: int
    value: float
    low: "_Split | int"
    high: "_Split | int"


@dataclass(frozen=True)
class KdTree:
    """A kd-tree with median splits along the widest axis. Leaves cover the whole space, not only the input points."""

    root: _Split | int

    @classmethod
    def build(
        cls, points: np.ndarray, leaf_size: int
    ) -> tuple["KdTree", list[np.ndarray]]:
        """Return the tree and each leaf's point indices. Only a leaf of identical points can exceed `leaf_size`."""
        leaves = []

        def build_node(indices: np.ndarray) -> _Split | int:
            if len(indices) <= leaf_size or not np.ptp(points[indices], axis=0).any():
                leaves.append(indices)
                return len(leaves) - 1
            axis = int(np.ptp(points[indices], axis=0).argmax())
            values = points[indices, axis]
            pivot = min(np.median(values), values[values < values.max()].max())
            return _Split(
                axis,
                pivot,
                build_node(indices[values <= pivot]),
                build_node(indices[values > pivot]),
            )

        return cls(build_node(np.arange(len(points)))), leaves

    def locate(self, points: np.ndarray) -> np.ndarray:
        """Return the ID of the leaf containing each point. Points on a boundary get the lowest ID."""
        leaf_ids = np.full(len(points), np.iinfo(np.int64).max)
        for leaf_id, indices in self.within(points, np.zeros(len(points))):
            leaf_ids[indices] = np.minimum(leaf_ids[indices], leaf_id)
        return leaf_ids

    def within(
        self, points: np.ndarray, squared_radii: np.ndarray
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each leaf within the search radius of any query point, with the indices of those points."""
        stack = [(self.root, np.arange(len(points)), np.zeros_like(points))]
        while stack:
            node, indices, axis_distances = stack.pop()
            in_radius = (axis_distances**2).sum(axis=1) <= squared_radii[indices]
            indices = indices[in_radius]
            axis_distances = axis_distances[in_radius]
            if len(indices) and isinstance(node, _Split):
                signed_distance = points[indices, node.axis] - node.value
                for child, distance in (
                    (node.high, -signed_distance),
                    (node.low, signed_distance),
                ):
                    child_distances = axis_distances.copy()
                    child_distances[:, node.axis] = np.maximum(
                        axis_distances[:, node.axis], distance
                    )
                    stack.append((child, indices, child_distances))
            elif len(indices):
                yield node, indices
