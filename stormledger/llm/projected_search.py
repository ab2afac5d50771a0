"""Approximate top-k search using stable projections and a chi-square test (SRS; Sun et al., 2014).

Appending one coordinate maps all vectors onto a sphere, reducing maximum inner product search to
nearest neighbour search. Under ``m`` Gaussian projections, a squared distance is scaled by a
chi-square variable with ``m`` degrees of freedom. Candidates are verified in order of projected
distance, until any vector nearer than the k-th best would have been seen with the given confidence.
"""

import math
from collections.abc import Iterator, Sequence

import numpy as np

from stormledger.llm.kdtree import PointIndex
from stormledger.llm.row_products import RowProductFn, row_products
from stormledger.workspace import register_pickle_by_value

# Added to squared distances on the unit sphere so rounding cannot exclude an identical vector.
_ROUNDING_TOLERANCE = 1e-6
# Queries per matrix multiplication. The result holds one value per (query, candidate) pair.
QUERY_BATCH_SIZE = 16

register_pickle_by_value(__name__)


def chi_square_cdf(value: float, dof: int) -> float:
    """Compute the chi-square CDF from the series for the lower incomplete gamma function."""
    half, shape = value / 2, dof / 2
    return sum(
        math.exp((shape + n) * math.log(half) - half - math.lgamma(shape + n + 1))
        for n in range(math.ceil(value) + 60)
    )


def chi_square_quantile(probability: float, dof: int) -> float:
    """Invert the chi-square CDF by bisection."""
    low, high = 0.0, 10.0 * dof + 100
    while high - low > 1e-9:
        middle = (low + high) / 2
        too_low = chi_square_cdf(middle, dof) < probability
        low, high = (middle, high) if too_low else (low, middle)
    return high


class Projection:
    """Gaussian random projection for vectors whose norm is at most ``radius``."""

    def __init__(
        self, width: int, radius: float, dimensions: int, confidence: float, seed: int
    ):
        self.width = width
        self.radius = radius
        self.dimensions = dimensions
        self._matrix = np.random.default_rng(seed).standard_normal(
            (width + 1, dimensions)
        )
        self._stretch = chi_square_quantile(confidence, dimensions)

    def of_candidates(self, vectors: np.ndarray) -> np.ndarray:
        """Map candidate vectors onto the unit sphere with an extra coordinate and project them."""
        scaled = vectors / self.radius
        extra_coord = np.sqrt(np.maximum(0, 1 - np.einsum("ij,ij->i", scaled, scaled)))
        return np.column_stack([scaled, extra_coord]) @ self._matrix

    def of_queries(self, vectors: np.ndarray) -> np.ndarray:
        """Normalise query vectors to unit length and project them."""
        return (
            vectors / np.linalg.norm(vectors, axis=1, keepdims=True) @ self._matrix[:-1]
        )

    def reach(self, query_norm: float, min_score: float) -> float:
        """Return the squared projected distance beyond which the search can stop."""
        squared_distance = max(0.0, 2 - 2 * min_score / query_norm / self.radius)
        return self._stretch * (squared_distance + _ROUNDING_TOLERANCE)


class _TopK:
    """Running top ``k`` scores of at least ``floor``, with ties broken by ascending id."""

    def __init__(self, k: int, floor: float):
        self._k = k
        self.floor = floor
        self.ids = np.zeros(0, np.int64)
        self.scores = np.zeros(0)

    def offer(self, ids: np.ndarray, scores: np.ndarray) -> None:
        """Merge verified candidates into the current top k."""
        eligible = scores >= self.floor
        ids = np.append(self.ids, ids[eligible])
        scores = np.append(self.scores, scores[eligible])
        top = np.lexsort((ids, -scores))[: self._k]
        self.ids, self.scores = ids[top], scores[top]
        if len(top) == self._k:
            self.floor = self.scores[-1]


class Searcher:
    """Search index over candidate vectors. ``verified`` counts candidates scored so far."""

    def __init__(self, projection: Projection, ids: np.ndarray, vectors: np.ndarray):
        self._projection = projection
        self._ids = ids
        self._vectors = vectors
        self._index = PointIndex(projection.of_candidates(vectors))
        self._coarse = (vectors / projection.radius).astype(np.float32)
        self._coarse_error = (projection.width + 2) * float(np.finfo(np.float32).eps)
        self.verified = 0

    def _candidates(
        self, query: np.ndarray, top_k: _TopK, cross_term_fn: RowProductFn | None
    ) -> Iterator[np.ndarray]:
        (point,), norm = self._projection.of_queries(query[None]), float(
            np.linalg.norm(query)
        )
        cutoff_fn = self._projection.reach
        return self._index.nearest_first(
            point, lambda: cutoff_fn(norm, top_k.floor), cross_term_fn
        )

    def _coarse_scores(self, queries: np.ndarray) -> list[RowProductFn]:
        unit_queries = queries / np.linalg.norm(queries, axis=1, keepdims=True)
        return row_products(self._coarse, unit_queries.astype(np.float32))

    def search(
        self,
        query_id: int,
        query: np.ndarray,
        k: int,
        floor: float = -math.inf,
        cross_term_fn: RowProductFn | None = None,
        coarse_score_fn: RowProductFn | None = None,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return ids and inner products of up to ``k`` other vectors scoring at least ``floor``.

        Candidates are scored in single precision, then rescored in double precision unless they
        miss the threshold by more than the rounding error. :meth:`search_all` supplies the query's
        products with the projected points (``cross_term_fn``) and vectors (``coarse_score_fn``).
        """
        top_k = _TopK(k, floor)
        norm = float(np.linalg.norm(query))
        coarse_score_fn = coarse_score_fn or self._coarse_scores(query[None])[0]
        for rows in self._candidates(query, top_k, cross_term_fn):
            self.verified += len(rows)
            coarse_threshold = (
                top_k.floor / norm / self._projection.radius - self._coarse_error
            )
            rows = rows[coarse_score_fn(rows) >= coarse_threshold]
            if len(rows := rows[self._ids[rows] != query_id]):
                # Unlike matmul, einsum rounds identical rows identically regardless of position.
                top_k.offer(
                    self._ids[rows], np.einsum("ij,j->i", self._vectors[rows], query)
                )
        return top_k.ids, top_k.scores

    def search_all(
        self,
        query_ids: Sequence[int],
        queries: np.ndarray,
        k: int,
        floors: Sequence[float],
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the :meth:`search` result for each query, batching the matrix multiplications."""
        for start in range(0, len(queries), QUERY_BATCH_SIZE):
            batch = queries[start : start + QUERY_BATCH_SIZE]
            cross_term_fns = self._index.cross_terms(self._projection.of_queries(batch))
            for i, product_fns in enumerate(
                zip(cross_term_fns, self._coarse_scores(batch)), start
            ):
                yield self.search(query_ids[i], queries[i], k, floors[i], *product_fns)
