"""Plan sequence packing from a length histogram using non-negative least squares (NNLS).

Follows Krell et al., "Efficient Sequence Packing without Cross-contamination" (2021). The cost
depends only on the window size, not on the number of pieces.
"""

from collections import Counter, defaultdict
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

_TOLERANCE = 1e-8
_STEPS_PER_LENGTH = 3


class Pack(NamedTuple):
    """A layout shared by ``repeats`` sequences. ``runs`` holds its (length, count) pairs."""

    runs: tuple[tuple[int, int], ...]
    repeats: int


def _integer_partitions(
    total: int, num_parts: int, max_part: int
) -> Iterator[tuple[int, ...]]:
    if num_parts == 1:
        yield (total,)
        return
    for first in range(min(total, max_part), -(-total // num_parts) - 1, -1):
        for rest in _integer_partitions(total - first, num_parts - 1, first):
            yield first, *rest


def exact_fit_combinations(window: int, depth: int) -> np.ndarray:
    """Return all combinations of up to ``depth`` lengths that sum to ``window``, zero-padded."""
    return np.fromiter(
        _integer_partitions(window, depth, window), np.dtype((np.intp, (depth,)))
    )


class _ActiveSet:
    """The active combinations and the incrementally updated inverse of their Gram matrix."""

    def __init__(self, combinations: np.ndarray, histogram: np.ndarray):
        self._combinations = combinations
        self._histogram = histogram
        self._inverse = np.zeros((len(histogram), len(histogram)))
        self.members = np.zeros(0, np.intp)

    def add(self, index: int) -> bool:
        """Add a combination, or return False if it is linearly dependent on the active set."""
        size = len(self.members)
        column = np.bincount(self._combinations[index], minlength=len(self._histogram))
        column[0] = 0
        dot_products = column[self._combinations[self.members]].sum(axis=1)
        nonzero = np.flatnonzero(dot_products)
        weights = dot_products[nonzero] @ self._inverse[nonzero, :size]
        schur_complement = column @ column - dot_products @ weights
        if schur_complement < _TOLERANCE**0.5:
            return False
        direction = np.append(weights, -1.0)
        self._inverse[size, : size + 1] = self._inverse[: size + 1, size] = 0
        self._inverse[: size + 1, : size + 1] += np.outer(
            direction / schur_complement, direction
        )
        self.members = np.append(self.members, index)
        return True

    def remove(self, position: int) -> None:
        """Remove the member at ``position``."""
        size = len(self.members)
        inverse = self._inverse[:size, :size]
        inverse -= np.outer(
            inverse[position] / inverse[position, position], inverse[position]
        )
        inverse[position:-1] = inverse[position + 1 :]
        inverse[:, position:-1] = inverse[:, position + 1 :]
        self.members = np.delete(self.members, position)

    def least_squares(self) -> np.ndarray:
        """Return the members' repeat counts that best fit the histogram; they may be negative."""
        size = len(self.members)
        targets = self._histogram[self._combinations[self.members]].sum(axis=1)
        return self._inverse[:size, :size] @ targets

    def shortfall(self, repeats: np.ndarray) -> np.ndarray:
        """Return the residual: the number of unassigned pieces of each length."""
        lengths = self._combinations[self.members]
        assigned_counts = np.bincount(
            lengths.ravel(), np.repeat(repeats, lengths.shape[1]), len(self._histogram)
        )
        assigned_counts[0] = 0
        return self._histogram - assigned_counts


def solve_repeats(combinations: np.ndarray, histogram: np.ndarray) -> np.ndarray:
    """Fit a non-negative repeat count per combination to the histogram by least squares.

    The Lawson-Hanson active-set method uses at most one combination per length, which keeps the
    rounding error small. ``histogram[n]`` is the number of pieces of length ``n``, and
    ``histogram[0]`` must be 0.
    """
    active = _ActiveSet(combinations, histogram.astype(float))
    lengths_by_position = np.ascontiguousarray(combinations.T)
    repeats = np.zeros(0)
    for _ in range(_STEPS_PER_LENGTH * len(histogram)):
        gains = active.shortfall(repeats).take(lengths_by_position).sum(axis=0)
        best = int(gains.argmax())
        if gains[best] <= _TOLERANCE * histogram.max() or not active.add(best):
            break
        repeats = np.append(repeats, 0.0)
        while len(
            negative := np.flatnonzero((unconstrained := active.least_squares()) < 0)
        ):
            step_sizes = repeats[negative] / (
                repeats[negative] - unconstrained[negative]
            )
            blocking_index = negative[step_sizes.argmin()]
            repeats = np.delete(
                repeats + step_sizes.min() * (unconstrained - repeats), blocking_index
            ).clip(0)
            active.remove(blocking_index)
        repeats = unconstrained
    solution = np.zeros(len(combinations))
    solution[active.members] = repeats
    return solution


def pack_greedily(histogram: np.ndarray) -> list[Pack]:
    """Pack pieces using best-fit decreasing, updating identical sequences in bulk."""
    window = len(histogram) - 1
    by_capacity: dict[int, list[Pack]] = defaultdict(
        list, {window: [Pack((), int(histogram.sum()))]}
    )
    for length in range(window, 0, -1):
        remaining = int(histogram[length])
        while remaining:
            capacity = next(
                capacity
                for capacity in range(length, window + 1)
                if by_capacity.get(capacity)
            )
            pack = by_capacity[capacity].pop()
            count = min(capacity // length, remaining)
            num_filled = min(pack.repeats, remaining // count)
            if num_filled < pack.repeats:
                by_capacity[capacity].append(Pack(pack.runs, pack.repeats - num_filled))
            by_capacity[capacity - count * length].append(
                Pack((*pack.runs, (length, count)), num_filled)
            )
            remaining -= num_filled * count
    return [
        pack
        for capacity in sorted(by_capacity)
        for pack in by_capacity[capacity]
        if pack.runs
    ]


def plan_packs(histogram: np.ndarray, depth: int = 3) -> list[Pack]:
    """Return packs holding exactly the pieces in ``histogram``, whose last index is the window size.

    Rounded repeat counts are capped by the available pieces, and the remainder is packed greedily.
    """
    window = len(histogram) - 1
    remaining = histogram.astype(np.int64)
    packs = [Pack(((window, 1),), int(remaining[window]))]
    remaining[window] = 0
    combinations = exact_fit_combinations(window, depth)
    solution = solve_repeats(combinations, remaining)
    for index in sorted(np.flatnonzero(solution >= 0.5), key=lambda i: -solution[i]):
        runs = tuple(Counter(filter(None, combinations[index].tolist())).items())
        repeats = min(
            round(solution[index]), *(int(remaining[n]) // count for n, count in runs)
        )
        for length, count in runs:
            remaining[length] -= repeats * count
        packs.append(Pack(runs, repeats))
    return [pack for pack in packs if pack.repeats] + pack_greedily(remaining)
