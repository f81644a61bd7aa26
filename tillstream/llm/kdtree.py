"""A balanced kd-tree with incremental nearest-neighbour search."""

from collections.abc import Iterator

import numpy as np

_FIRST_STEP, _LARGEST_STEP = 32, 1024


class KdTree:
    """A kd-tree split at the median of the highest-variance axis. Leaf bounding boxes cover the entire space."""

    def __init__(self, points: np.ndarray, leaf_size: float):
        self._points = points
        self._axes = []
        self._cuts = []
        unbounded = np.full(points.shape[1], np.inf)
        cells = [(np.arange(len(points)), -unbounded, unbounded)]
        while len(points) > max(leaf_size, 2) * len(cells):
            cells = [child for cell in cells for child in self._halves(*cell)]
        self._members, lows, highs = zip(*cells)
        self._lows = np.array(lows)
        self._highs = np.array(highs)
        self.leaves = len(cells)

    def _halves(
        self, indices: np.ndarray, low: np.ndarray, high: np.ndarray
    ) -> list[tuple[np.ndarray, ...]]:
        axis = self._points[indices].var(axis=0).argmax()
        middle = len(indices) // 2
        indices = indices[np.argpartition(self._points[indices, axis], middle)]
        median = self._points[indices[middle], axis]
        axis_mask = np.arange(len(low)) == axis
        self._axes.append(axis)
        self._cuts.append(median)
        lower, upper = indices[:middle], indices[middle:]
        return [
            (lower, low, np.where(axis_mask, median, high)),
            (upper, np.where(axis_mask, median, low), high),
        ]

    def leaf_of(self, points: np.ndarray) -> np.ndarray:
        """Return the index of the leaf containing each point."""
        axes = np.array(self._axes)
        splits = np.array(self._cuts)
        nodes = np.zeros(len(points), np.int64)
        for _ in range(self.leaves.bit_length() - 1):
            nodes = (
                2 * nodes
                + 1
                + (points[np.arange(len(points)), axes[nodes]] >= splits[nodes])
            )
        return nodes - (self.leaves - 1)

    def gaps(self, point: np.ndarray) -> np.ndarray:
        """Return the squared distance from ``point`` to each leaf's bounding box."""
        deltas = np.clip(point, self._lows, self._highs) - point
        return np.einsum("ij,ij->i", deltas, deltas)

    def nearest_first(
        self, point: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield all points in order of increasing distance, as batches of indices and squared distances.

        Leaves are visited lazily: a point is yielded once no unvisited leaf's bounding box is closer.
        """
        leaf_distances = self.gaps(point)
        leaves = np.argsort(leaf_distances)
        lower_bounds = np.append(leaf_distances[leaves], np.inf)
        pending = np.empty(0, np.int64)
        distances = np.empty(0)
        num_visited = 0
        batch_size = _FIRST_STEP
        while num_visited < self.leaves:
            leaf_batch = leaves[num_visited : 4 * num_visited + 1]
            num_visited += len(leaf_batch)
            indices = np.concatenate([self._members[leaf] for leaf in leaf_batch])
            deltas = self._points.take(indices, axis=0) - point
            pending = np.append(pending, indices)
            distances = np.append(distances, np.einsum("ij,ij->i", deltas, deltas))
            is_ready = distances <= lower_bounds[num_visited]
            ready = np.flatnonzero(is_ready)[np.argsort(distances[is_ready])]
            while len(ready):
                yield pending[ready[:batch_size]], distances[ready[:batch_size]]
                ready = ready[batch_size:]
                batch_size = min(2 * batch_size, _LARGEST_STEP)
            pending = pending[~is_ready]
            distances = distances[~is_ready]
