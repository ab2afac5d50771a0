"""A kd-tree over low-dimensional points. All distances are squared."""

from collections.abc import Callable, Iterator

import numpy as np

from stormledger.llm.row_products import RowProductFn, row_products
from stormledger.workspace import register_pickle_by_value

LEAF_POINTS = 32
_INITIAL_LEAVES = 16
_INITIAL_POINTS = 64
_GROWTH_FACTOR = 4

register_pickle_by_value(__name__)


def required_depth(num_points: int, leaf_size: int) -> int:
    """Return the tree depth needed to split ``num_points`` into leaves of at most ``leaf_size``."""
    return (max(0, num_points - 1) // leaf_size).bit_length()


def box_distances(lows: np.ndarray, highs: np.ndarray, point: np.ndarray) -> np.ndarray:
    """Return the squared distance from ``point`` to each bounding box."""
    deltas = np.maximum(np.maximum(lows - point, point - highs), 0)
    return np.einsum("ij,ij->i", deltas, deltas)


class KdTree:
    """A kd-tree of ``depth`` levels, with median splits on each cell's highest-variance axis."""

    def __init__(self, points: np.ndarray, depth: int):
        self._levels = []
        self.lows = np.full((1, points.shape[1]), -np.inf)
        self.highs = -self.lows
        groups = [points]
        for _ in range(depth):
            dimensions, splits = map(np.array, zip(*map(self._split, groups)))
            self._levels.append((dimensions, splits))
            masks = [
                group[:, dim] > split
                for group, dim, split in zip(groups, dimensions, splits)
            ]
            groups = [
                group[mask]
                for group, high in zip(groups, masks)
                for mask in (~high, high)
            ]
            self.lows, self.highs = self.lows.repeat(2, axis=0), self.highs.repeat(
                2, axis=0
            )
            left_cells = 2 * np.arange(len(splits))
            self.highs[left_cells, dimensions] = self.lows[
                left_cells + 1, dimensions
            ] = splits

    @staticmethod
    def _split(points: np.ndarray) -> tuple[int, float]:
        if not len(points):
            return 0, 0.0
        dimension = int(points.var(axis=0).argmax())
        return dimension, float(np.median(points[:, dimension]))

    def locate(self, points: np.ndarray) -> np.ndarray:
        """Return the index of the leaf cell containing each point."""
        cells = np.zeros(len(points), np.int64)
        rows = np.arange(len(points))
        for dimensions, splits in self._levels:
            cells = 2 * cells + (points[rows, dimensions[cells]] > splits[cells])
        return cells


class PointIndex:
    """A nearest-neighbour index of points grouped by kd-tree leaf, with tight bounding boxes."""

    def __init__(self, points: np.ndarray):
        leaves = KdTree(points, required_depth(len(points), LEAF_POINTS)).locate(points)
        self._rows = np.argsort(leaves, kind="stable")
        self._points = points[self._rows]
        self._squares = np.einsum("ij,ij->i", self._points, self._points)
        self._sizes = np.unique(leaves, return_counts=True)[1]
        self._starts = np.cumsum(self._sizes) - self._sizes
        self._lows = np.minimum.reduceat(self._points, self._starts)
        self._highs = np.maximum.reduceat(self._points, self._starts)

    def _open(
        self, leaves: np.ndarray, point: np.ndarray, cross_term_fn: RowProductFn
    ) -> tuple[np.ndarray, np.ndarray]:
        sizes = self._sizes[leaves]
        offsets = (self._starts[leaves] - sizes.cumsum() + sizes).repeat(sizes)
        indices = offsets + np.arange(len(offsets))
        return (
            self._rows.take(indices),
            self._squares.take(indices) - cross_term_fn(indices) + point @ point,
        )

    def cross_terms(self, points: np.ndarray) -> list[RowProductFn]:
        """Return each point's ``cross_term_fn`` for :meth:`nearest_first`.

        Passing a small batch of query points lets them share the computation.
        """
        return row_products(self._points, 2 * points)

    def nearest_first(
        self,
        point: np.ndarray,
        get_radius: Callable[[], float],
        cross_term_fn: RowProductFn | None = None,
    ) -> Iterator[np.ndarray]:
        """Yield growing batches of row indices by increasing distance, up to ``get_radius()``.

        A leaf is scanned only if it may contain the next row, so a shrinking radius prunes the
        search.
        """
        cross_term_fn = cross_term_fn or self.cross_terms(point[None])[0]
        bounds = box_distances(self._lows, self._highs, point)
        unvisited = np.argsort(bounds)
        rows = np.zeros(0, np.intp)
        distances = np.zeros(0)
        leaf_count = _INITIAL_LEAVES
        batch_size = _INITIAL_POINTS
        frontier = 0.0
        while len(unvisited):
            unvisited = unvisited[bounds[unvisited] <= get_radius()]
            new_rows, new_distances = self._open(
                unvisited[:leaf_count], point, cross_term_fn
            )
            is_pending = distances > frontier
            rows = np.concatenate([rows[is_pending], new_rows])
            distances = np.concatenate([distances[is_pending], new_distances])
            unvisited = unvisited[leaf_count:]
            leaf_count = leaf_count * _GROWTH_FACTOR
            frontier = bounds[unvisited[0]] if len(unvisited) else np.inf
            ready = np.flatnonzero(distances <= min(frontier, get_radius()))
            ready = ready.take(np.argsort(distances.take(ready)))
            sorted_distances, start = distances.take(ready), 0
            while (
                end := min(
                    start + batch_size,
                    sorted_distances.searchsorted(get_radius(), "right"),
                )
            ) > start:
                yield rows.take(ready[start:end])
                start, batch_size = end, max(batch_size, _GROWTH_FACTOR * (end - start))
