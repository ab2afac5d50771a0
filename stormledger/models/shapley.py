"""Exact path-dependent Shapley values for regression trees, computed per batch within a task.

A feature's Shapley value is the integral, over t from 0 to 1, of the partial derivative of the
expected prediction with respect to that feature's inclusion probability, when every feature is
included with probability t (Owen, "Multilinear Extensions of Games", 1972). Each leaf's term in
the integrand is a polynomial with one factor per feature on its path, so Gauss-Legendre quadrature
is exact with a few points. The term depends on a row only through which of those features fail
their split conditions, so it is computed once per failure bitmask and looked up for each row.

Rows have few distinct split patterns within a small subtree. Leaf contributions are therefore
summed for one representative row per pattern, so each row needs one lookup per subtree rather
than one per leaf.
"""

from collections import defaultdict
from collections.abc import Callable, Iterator, Mapping, Sequence
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pandas as pd

from stormledger.models.trees import Tree

# A subtree's split outcomes must fit into 32 bits.
LEAVES_PER_BRANCH = 32

_SPLIT_CACHE_SIZE = 512


class _Path(NamedTuple):
    """A tree node and the state of the decision path leading to it.

    Attributes:
        node: Index of the node in the tree.
        value: Prediction at the node.
        shares: Per path feature, the fraction of training weight that satisfies its splits.
        failures: Per-row bitmask, with bit k set if the row fails a split on the k-th path feature.
    """

    node: int
    value: float
    shares: dict[int, float]
    failures: np.ndarray


def _subtree_splits(tree: Tree) -> dict[int, list[int]]:
    """Map each node to all split nodes in the subtree rooted at it."""
    splits_by_node = {}

    def visit(node: int) -> list[int]:
        left, right = tree.left[node], tree.right[node]
        splits_by_node[node] = (
            [] if tree.is_leaf(node) else [node, *visit(left), *visit(right)]
        )
        return splits_by_node[node]

    visit(0)
    return splits_by_node


def _descend(
    tree: Tree,
    columns: Mapping[int, np.ndarray],
    start: _Path,
    should_stop: Callable[[int], bool],
) -> Iterator[_Path]:
    """Traverse depth-first from ``start``, yielding each path as soon as ``should_stop`` holds."""
    stack = [start]
    while stack:
        node, _, shares, failures = path = stack.pop()
        if should_stop(node):
            yield path
            continue
        feature = tree.feature[node]
        bit = np.uint32(1 << [*shares, feature].index(feature))
        goes_right = (columns[feature] > tree.threshold[node]) * bit
        for child, failure_mask in (
            (tree.left[node], goes_right),
            (tree.right[node], bit - goes_right),
        ):
            share = {
                feature: shares.get(feature, 1) * tree.weight[child] / tree.weight[node]
            }
            stack.append(
                _Path(child, tree.value[child], shares | share, failures | failure_mask)
            )


def _contributions(
    leaves: Sequence[_Path], patterns: np.ndarray, quadrature: np.ndarray
) -> np.ndarray:
    """Compute Shapley contributions, indexed by leaf, path feature and failure pattern."""
    t, dt = quadrature
    shares = np.array([[*leaf.shares.values()] for leaf in leaves])[:, :, None]
    values = np.array([leaf.value for leaf in leaves])[:, None, None]
    failure_mask = (
        (patterns[:, None, :] >> np.arange(shares.shape[1])[:, None]) & 1
    ).astype(bool)

    # Probability of passing a feature's splits: its weight fraction if unknown, else 0 or 1 by row.
    prob_if_failing = shares * (1 - t)
    prob_if_passing = prob_if_failing + t
    weights = values * dt * prob_if_passing.prod(axis=1, keepdims=True)
    path_prob_ratio = np.exp(
        np.log(prob_if_failing / prob_if_passing).swapaxes(1, 2)
        @ failure_mask.astype(float)
    )
    contributions = (weights * (1 - shares) / prob_if_passing) @ path_prob_ratio
    np.copyto(contributions, (weights / (t - 1)) @ path_prob_ratio, where=failure_mask)
    return contributions


def _add_leaf_contributions(
    leaves: Sequence[_Path], quadrature: np.ndarray, totals: np.ndarray
) -> None:
    """Add to ``totals`` the contributions of leaves with the same number of path features."""
    row_indices = np.arange(totals.shape[1])
    num_patterns = 2 ** len(leaves[0].shares)
    # If possible patterns outnumber rows, evaluate only the observed patterns.
    use_lookup = num_patterns < len(row_indices)
    patterns = (
        row_indices[None, :num_patterns]
        if use_lookup
        else np.array([leaf.failures for leaf in leaves])
    )
    for leaf, table in zip(leaves, _contributions(leaves, patterns, quadrature)):
        # Indices are always in range; mode="clip" just avoids NumPy's slower bounds check.
        row_contributions = (
            table.take(leaf.failures, axis=1, mode="clip") if use_lookup else table
        )
        for feature, contributions in zip(leaf.shares, row_contributions):
            totals[feature] += contributions


def _is_above(column: np.ndarray, threshold: float) -> np.ndarray:
    """Return a uint8 mask of the values greater than ``threshold``."""
    return (column > threshold).view(np.uint8)


def _group_rows_by_pattern(
    failures: np.ndarray, outcomes: Sequence[np.ndarray]
) -> tuple[np.ndarray, np.ndarray]:
    """Group rows by failures and split outcomes; return group IDs and one row index per group."""
    keys = failures.astype(np.int64)
    for offset in range(0, len(outcomes), 8):
        packed_bits = np.zeros(len(keys), dtype=np.uint8)
        for outcome in outcomes[offset : offset + 8]:
            packed_bits += packed_bits
            packed_bits |= outcome
        keys <<= 8
        keys |= packed_bits
    group_ids, unique_keys = pd.factorize(keys)
    representatives = np.empty(len(unique_keys), dtype=np.intp)
    representatives[group_ids] = np.arange(len(group_ids))
    return group_ids, representatives


def _add_branch_contributions(
    tree: Tree,
    subtree_root: _Path,
    splits: Sequence[int],
    columns: Mapping[int, np.ndarray],
    evaluate_split: Callable[[int, float], np.ndarray],
    quadrature: np.ndarray,
    totals: np.ndarray,
) -> None:
    """Add the contributions of all leaves under ``subtree_root`` to ``totals``."""
    conditions = {(tree.feature[node], tree.threshold[node]) for node in splits}
    group_ids, representatives = _group_rows_by_pattern(
        subtree_root.failures, [evaluate_split(*cond) for cond in conditions]
    )

    split_columns = {
        feature: columns[feature].take(representatives) for feature in dict(conditions)
    }
    leaves_by_feature_count = defaultdict(list)
    group_totals = np.zeros((len(totals), len(representatives)))
    for leaf in _descend(
        tree,
        split_columns,
        subtree_root._replace(failures=subtree_root.failures[representatives]),
        tree.is_leaf,
    ):
        leaves_by_feature_count[len(leaf.shares)].append(leaf)
    for leaves in leaves_by_feature_count.values():
        _add_leaf_contributions(leaves, quadrature, group_totals)
    for feature in {*subtree_root.shares, *split_columns}:
        totals[feature] += group_totals[feature].take(group_ids, mode="clip")


def shapley_values(trees: Sequence[Tree], depth: int, rows: np.ndarray) -> np.ndarray:
    """Return each feature's contribution to the mean prediction of ``trees``, shaped like ``rows``.

    ``depth`` is an upper bound on the depth of the trees.
    """
    points, weights = np.polynomial.legendre.leggauss(max(1, (depth + 1) // 2))
    quadrature = np.array([points + 1, weights]) / 2
    columns = dict(enumerate(np.ascontiguousarray(rows.T)))
    totals = np.zeros(rows.T.shape)

    # Cache the outcomes, since the same few splits recur across the trees of a forest.
    @lru_cache(_SPLIT_CACHE_SIZE)
    def evaluate_split(feature: int, threshold: float) -> np.ndarray:
        return _is_above(columns[feature], threshold)

    for tree in trees:
        splits_by_node = _subtree_splits(tree)
        root = _Path(0, tree.value[0], {}, np.zeros(len(rows), dtype=np.uint32))
        for subtree_root in _descend(
            tree,
            columns,
            root,
            lambda node: len(splits_by_node[node]) < LEAVES_PER_BRANCH,
        ):
            _add_branch_contributions(
                tree,
                subtree_root,
                splits_by_node[subtree_root.node],
                columns,
                evaluate_split,
                quadrature,
                totals,
            )
    return totals.T / max(len(trees), 1)
