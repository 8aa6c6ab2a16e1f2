"""A kd-tree for low-dimensional points, with incremental nearest-neighbour search."""

import numpy as np

LEAF_SIZE = 32


class KdTree:
    """Splits at the median of the widest dimension until leaves have at most ``leaf_size`` points."""

    def __init__(self, points: np.ndarray, leaf_size: int = LEAF_SIZE):
        leaves, stack = [], [np.arange(len(points))]
        while stack:
            indices = stack.pop()
            if len(indices) <= leaf_size:
                leaves.append(indices)
                continue
            node_points = points[indices]
            # Split at a multiple of the leaf size, so that all leaves but one are full.
            split_index = leaf_size * (-(-len(indices) // leaf_size) // 2)
            order = np.argpartition(
                node_points[:, np.ptp(node_points, axis=0).argmax()], split_index
            )
            stack += [indices[order[split_index:]], indices[order[:split_index]]]
        self.rows = np.array([np.resize(indices, leaf_size) for indices in leaves])
        self.points = points[self.rows]
        self.low, self.high = self.points.min(axis=1), self.points.max(axis=1)
        self.squares = np.einsum("lpd,lpd->lp", self.points, self.points)
        self.squares[-1, len(leaves[-1]) :] = np.nan


class IncrementalNeighbourSearch:
    """Incremental nearest-neighbour search around a query point (Hjaltason and Samet, 1999).

    Leaves are visited in order of bounding-box distance, and a point is returned only once no
    unvisited leaf could contain a nearer one. All distances are squared.
    """

    def __init__(self, tree: KdTree, query: np.ndarray):
        axis_distances = np.maximum(0, np.maximum(tree.low - query, query - tree.high))
        lower_bounds = np.einsum("ld,ld->l", axis_distances, axis_distances)
        self._tree = tree
        self._centre = query
        self._closed = np.argsort(lower_bounds, kind="stable")
        self._bounds = lower_bounds[self._closed]
        self._rows = np.empty(0, np.int64)
        self._distances = np.empty(0)

    def next_nearest(self, count: int, limit: float = np.inf) -> np.ndarray:
        """Return row indices of the next ``count`` points, plus ties, within distance ``limit``."""
        num_missing = count - len(self._rows)
        if num_missing > 0:
            self._open(
                min(
                    num_missing // self._tree.rows.shape[1] + 2,
                    self._leaves_within(limit),
                )
            )
        cutoff = self._reach(count, limit)
        if num_leaves := self._leaves_within(cutoff):
            self._open(num_leaves)
            cutoff = self._reach(count, limit)
        within_cutoff = self._distances <= cutoff
        indices = self._rows.compress(within_cutoff)
        remaining = np.flatnonzero(~within_cutoff)
        self._rows, self._distances = self._rows.take(remaining), self._distances.take(
            remaining
        )
        return indices

    def _reach(self, count: int, limit: float) -> float:
        """Return the ``count``-th smallest buffered distance, or ``limit`` if absent or larger."""
        if len(self._rows) < count:
            return limit
        return min(limit, np.partition(self._distances, count - 1)[count - 1])

    def _leaves_within(self, distance: float) -> int:
        return np.searchsorted(self._bounds, distance, "right")

    def _open(self, count: int) -> None:
        tree = self._tree
        query = self._centre
        leaves = self._closed[:count]
        self._closed, self._bounds = self._closed[count:], self._bounds[count:]
        dot_products = tree.points[leaves].reshape(-1, len(query)) @ query
        distances = tree.squares[leaves].ravel() - 2 * dot_products + query @ query
        is_valid = ~np.isnan(distances)
        self._rows = np.concatenate([self._rows, tree.rows[leaves].ravel()[is_valid]])
        self._distances = np.concatenate([self._distances, distances[is_valid]])
