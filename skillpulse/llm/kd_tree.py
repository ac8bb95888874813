"""A balanced, array-backed kd-tree that supports vectorised lookups."""

import numpy as np


class KdTree:
    """A kd-tree with `depth` levels, each split at the median of the highest-variance axis.

    `leaves` holds the row indices of each leaf, and `low` and `high` hold each leaf's bounding box. There must be at
    least as many points as leaves.
    """

    def __init__(self, points: np.ndarray, depth: int):
        self.leaves = [np.arange(len(points))]
        self._splits = []
        self.high = np.full((1, points.shape[1]), np.inf)
        self.low = -self.high
        for _ in range(depth):
            axes, thresholds, children = [], [], []
            for rows in self.leaves:
                axes.append(points[rows].var(axis=0).argmax())
                sorted_rows = rows[np.argsort(points[rows, axes[-1]], kind="stable")]
                mid = len(rows) // 2
                thresholds.append(points[sorted_rows[mid], axes[-1]])
                children += [sorted_rows[:mid], sorted_rows[mid:]]
            left_idx = 2 * np.arange(len(axes))
            self.leaves, self.low, self.high = (
                children,
                self.low.repeat(2, axis=0),
                self.high.repeat(2, axis=0),
            )
            self.high[left_idx, axes] = self.low[left_idx + 1, axes] = thresholds
            self._splits.append((np.array(axes), np.array(thresholds)))

    def leaf_of(self, points: np.ndarray) -> np.ndarray:
        """Return, for each point, the index of a leaf whose bounding box contains it."""
        nodes = np.zeros(len(points), np.int64)
        for axes, thresholds in self._splits:
            nodes = 2 * nodes + (
                points[np.arange(len(points)), axes[nodes]] >= thresholds[nodes]
            )
        return nodes

    def gaps(self, points: np.ndarray) -> np.ndarray:
        """Return the squared distance from each point to each leaf's bounding box."""
        sq_distances = np.zeros((len(points), len(self.leaves)))
        for coords, low, high in zip(points.T[:, :, None], self.low.T, self.high.T):
            sq_distances += (coords - np.clip(coords, low, high)) ** 2
        return sq_distances
