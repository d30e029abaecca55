"""Plan sequence packing from a histogram of piece lengths.

This is the cutting-stock problem, solved by column generation (Gilmore and Gomory, "A linear
programming approach to the cutting-stock problem", 1961). A *pattern* gives the number of pieces of
each length in one sequence. Running time depends on the capacity, not on the number of pieces.
"""

from collections.abc import Iterator, Mapping

import numpy as np

_EPSILON = 1e-7
_COLUMNS_PER_PRICING = 32
# Column generation tails off: further pricing rounds save only thousandths of a percent.
_MAX_PRICINGS = 200


def plan_patterns(
    histogram: Mapping[int, int], capacity: int, tolerance: float = 1e-4
) -> list[tuple[dict[int, int], int]]:
    """Return ``(piece counts by length, sequence count)`` pairs that cover ``histogram`` exactly.

    The LP relaxation is solved to within ``tolerance`` of its optimum, or until the iteration limit
    is reached. The solution is rounded down, and the few remaining pieces are packed first-fit.
    """
    if not histogram:
        return []
    lengths = np.array(sorted(histogram, reverse=True))
    remaining = np.array([histogram[length] for length in lengths])
    plan = []
    for pattern, usage in zip(
        *solve_relaxation(lengths, remaining, capacity, tolerance)
    ):
        in_pattern = pattern > 0
        num_sequences = min(
            int(usage + _EPSILON), (remaining[in_pattern] // pattern[in_pattern]).min()
        )
        if num_sequences > 0:
            plan.append((pattern, num_sequences))
            remaining = remaining - num_sequences * pattern
    while remaining.any():
        pattern = _first_fit_pattern(lengths, remaining, capacity)
        num_sequences = (remaining[pattern > 0] // pattern[pattern > 0]).min()
        plan.append((pattern, num_sequences))
        remaining = remaining - num_sequences * pattern
    return [
        (
            {int(lengths[i]): int(pattern[i]) for i in np.flatnonzero(pattern)},
            int(num_sequences),
        )
        for pattern, num_sequences in plan
    ]


def solve_relaxation(
    lengths: np.ndarray, demand: np.ndarray, capacity: int, tolerance: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return one pattern per length and the fractional usage that meets ``demand`` at minimum total.

    ``lengths`` must be in descending order. Uses the revised simplex method: each length has a dual
    price, and a pattern whose total price exceeds 1 (negative reduced cost) enters the basis.
    """
    basis = _build_greedy_basis(lengths, demand, capacity)
    lower_bound = lengths @ demand / capacity
    for _ in range(_MAX_PRICINGS):
        candidates = list(_generate_patterns(lengths, basis.prices, capacity))
        lower_bound = max(
            lower_bound, basis.uses.sum() / (basis.prices @ candidates[0])
        )
        if basis.uses.sum() <= (1 + tolerance + _EPSILON) * lower_bound:
            break
        for pattern in candidates:
            if basis.prices @ pattern > 1 + _EPSILON:
                basis.enter(pattern)
    return basis.patterns, basis.uses


class _Basis:
    """A simplex basis: its patterns, their usage, and the dual price of each length.

    The initial basis puts every piece in its own sequence.
    """

    def __init__(self, demand: np.ndarray) -> None:
        self.patterns = np.eye(len(demand), dtype=np.int64)
        self.uses = demand.astype(float)
        self.prices = np.ones(len(demand))
        self._inverse = np.eye(len(demand))

    def enter(self, pattern: np.ndarray, leaving: int | None = None) -> None:
        """Pivot ``pattern`` into the basis at index ``leaving``, chosen by ratio test if omitted."""
        nonzero = np.flatnonzero(pattern)
        direction = (self._inverse[:, nonzero] * pattern[nonzero]).sum(axis=1)
        if leaving is None:
            eligible = np.flatnonzero(direction > _EPSILON)
            # Break ratio ties by the largest pivot to keep the inverse numerically stable.
            leaving = eligible[
                np.argmin((self.uses[eligible] + _EPSILON) / direction[eligible])
            ]
        step = self.uses[leaving] / direction[leaving]
        pivot_row = self._inverse[leaving] / direction[leaving]
        changed = np.flatnonzero(np.abs(direction) > _EPSILON**2)
        self._inverse[changed] -= np.outer(direction[changed], pivot_row)
        self.uses = np.maximum(self.uses - step * direction, 0)
        self.prices = self.prices - (self.prices @ pattern - 1) * pivot_row
        self.patterns[leaving], self.uses[leaving], self._inverse[leaving] = (
            pattern,
            step,
            pivot_row,
        )


def _first_fit_pattern(
    lengths: np.ndarray, available: np.ndarray, free_space: int
) -> np.ndarray:
    pattern = np.zeros(len(lengths), np.int64)
    while len(
        candidates := np.flatnonzero((lengths <= free_space) & (pattern < available))
    ):
        longest = candidates[0]
        pattern[longest] = min(free_space // lengths[longest], available[longest])
        free_space -= pattern[longest] * lengths[longest]
    return pattern


def _build_greedy_basis(
    lengths: np.ndarray, demand: np.ndarray, capacity: int
) -> _Basis:
    """Build a starting basis of first-fit patterns, each used until one of its lengths is exhausted."""
    basis = _Basis(demand)
    available = capacity // lengths
    for _ in lengths:
        pattern = _first_fit_pattern(lengths, available, capacity)
        nonzero = np.flatnonzero(pattern)
        leaving = nonzero[np.argmin(basis.uses[nonzero] / pattern[nonzero])]
        basis.enter(pattern, leaving)
        available[leaving] = 0
    return basis


def _generate_patterns(
    lengths: np.ndarray, prices: np.ndarray, capacity: int
) -> Iterator[np.ndarray]:
    """Yield the top unbounded-knapsack patterns, best first, each seeded with a different length."""
    price_by_length = np.zeros(capacity + 1)
    index_by_length = np.zeros(capacity + 1, np.int64)
    price_by_length[lengths], index_by_length[lengths] = np.maximum(
        prices, 0
    ), np.arange(len(lengths))
    # A length with zero price represents padding.
    best_value = np.zeros(capacity + 1)
    last_length = np.zeros(capacity + 1, np.int64)
    for free_space in range(1, capacity + 1):
        options = best_value[:free_space] + price_by_length[free_space:0:-1]
        remainder = options.argmax()
        best_value[free_space], last_length[free_space] = (
            options[remainder],
            free_space - remainder,
        )
    for seed_index in np.argsort(-prices - best_value[capacity - lengths])[
        :_COLUMNS_PER_PRICING
    ]:
        pattern = np.zeros(len(lengths), np.int64)
        pattern[seed_index], free_space = 1, capacity - lengths[seed_index]
        while free_space:
            pattern[index_by_length[last_length[free_space]]] += (
                price_by_length[last_length[free_space]] > 0
            )
            free_space -= last_length[free_space]
        yield pattern
