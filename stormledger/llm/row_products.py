"""Lazily computed inner products between a small batch of vectors and selected matrix rows."""

from collections.abc import Callable
from functools import partial

import numpy as np

from stormledger.workspace import register_pickle_by_value

# Copying a row out of a matrix is much more expensive than multiplying it without a copy.
MAX_COPIED_SHARE = 1 / 8

RowProductFn = Callable[[np.ndarray], np.ndarray]

register_pickle_by_value(__name__)


def row_products(matrix: np.ndarray, vectors: np.ndarray) -> list[RowProductFn]:
    """Return one function per vector that computes its inner products with given ``matrix`` rows.

    Small requests copy only the selected rows. The first large request computes the full matrix
    product, which is cached and reused for all vectors.
    """
    cached_products = None

    def compute_products(vector_index: int, row_indices: np.ndarray) -> np.ndarray:
        nonlocal cached_products
        if cached_products is None:
            if len(row_indices) <= MAX_COPIED_SHARE * len(matrix):
                return matrix.take(row_indices, axis=0) @ vectors[vector_index]
            cached_products = vectors @ matrix.T
        return cached_products[vector_index].take(row_indices)

    return [
        partial(compute_products, vector_index) for vector_index in range(len(vectors))
    ]
