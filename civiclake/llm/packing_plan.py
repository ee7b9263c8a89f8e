"""Build a bin-packing plan from a histogram of lengths using linear grouping.

1. Split the large pieces into groups of equal cardinality and round each length up to its group's maximum.
2. Solve a linear programme (LP) for how often to use each configuration of those rounded sizes.
3. Replace the rounded sizes with the actual lengths.
4. Use best fit to place the small pieces and the few left over from rounding the LP solution.

Sequences with the same layout are handled as one run. The running time and plan size therefore depend on the
capacity and the number of groups, not on the number of documents.
"""

from collections import Counter, defaultdict, deque
from collections.abc import Mapping
from typing import NamedTuple

import numpy as np

_TOLERANCE = 1e-7
# Every intermediate basis is a feasible packing, so it is safe to stop early if the solver stalls.
_PIVOTS_PER_SIZE = 30


class Placement(NamedTuple):
    """An assignment of equal-length pieces to consecutive sequences.

    Covers ``pieces`` pieces starting at ``first_rank``, with ``per_sequence`` of them in each sequence.
    """

    length: int
    first_rank: int
    pieces: int
    first_sequence: int
    per_sequence: int
    first_offset: int


class _Run(NamedTuple):
    first: int
    sequences: int
    used: int


def plan_packing(
    histogram: Mapping[int, int], capacity: int, num_groups: int, small_fraction: float
) -> list[Placement]:
    """Place ``histogram[length]`` pieces of each length. Lengths up to ``small_fraction * capacity`` are small."""
    plan = _Plan(capacity)
    large_counts = {
        length: count
        for length, count in histogram.items()
        if small_fraction * capacity < length < capacity
    }
    groups = build_linear_groups(large_counts, num_groups)
    demands = [sum(count for _, count in group) for group in groups.values()]
    for sizes, num_sequences in solve_configuration_lp(list(groups), demands, capacity):
        plan.substitute([groups[size] for size in sizes], num_sequences)
    for length in sorted(histogram, reverse=True):
        plan.best_fit(length, histogram[length] - plan.placed[length])
    return plan.placements


def build_linear_groups(
    histogram: Mapping[int, int], num_groups: int
) -> dict[int, deque[tuple[int, int]]]:
    """Split pieces into groups of equal cardinality and return their (length, count) pairs, keyed by rounded size.

    Groups with the same rounded size are merged.
    """
    cardinality = -(-sum(histogram.values()) // num_groups)
    groups: dict[int, deque[tuple[int, int]]] = defaultdict(deque)
    rounded_size = free_slots = 0
    for length, count in sorted(histogram.items(), reverse=True):
        while count:
            if not free_slots:
                rounded_size, free_slots = length, cardinality
            num_assigned = min(count, free_slots)
            groups[rounded_size].append((length, num_assigned))
            count = count - num_assigned
            free_slots = free_slots - num_assigned
    return groups


def solve_configuration_lp(
    sizes: list[int], demands: list[int], capacity: int
) -> list[tuple[list[int], int]]:
    """Minimise the sequences needed to meet ``demands``; return each configuration and its count, rounded down.

    Uses the simplex method with column generation: the entering configuration is the optimal knapsack solution
    at the current dual prices.
    """
    if not sizes:
        return []
    weights = np.array(sizes)
    basis = np.diag(capacity // weights)
    inverse = np.diag(1.0 / basis.diagonal())
    solution = inverse @ np.array(demands, float)
    for _ in range(_PIVOTS_PER_SIZE * len(sizes)):
        dual_prices = inverse.sum(axis=0)
        entering = _solve_knapsack(weights, dual_prices, capacity)
        if dual_prices @ entering <= 1 + _TOLERANCE:
            break
        direction = inverse @ entering
        ratios = np.where(
            direction > _TOLERANCE, solution / np.maximum(direction, _TOLERANCE), np.inf
        )
        leaving = ratios.argmin()
        pivot_row = inverse[leaving] / direction[leaving]
        inverse -= np.outer(direction, pivot_row)
        solution = np.maximum(solution - ratios[leaving] * direction, 0)
        basis[leaving], inverse[leaving], solution[leaving] = (
            entering,
            pivot_row,
            ratios[leaving],
        )
    rounded = (solution + _TOLERANCE).astype(np.int64).tolist()
    return [
        (np.repeat(weights, config).tolist(), count)
        for config, count in zip(basis, rounded, strict=True)
        if count
    ]


def _solve_knapsack(
    weights: np.ndarray, values: np.ndarray, capacity: int
) -> np.ndarray:
    """Solve the unbounded knapsack problem and return the count of each item."""
    # dp[capacity + space] is the best value for that much free space; earlier entries represent negative space.
    dp = np.concatenate(
        [np.full(capacity, -np.inf), np.zeros(capacity + weights.min())]
    )
    blocks = np.lib.stride_tricks.sliding_window_view(dp, weights.min(), writeable=True)
    for space in range(weights.min(), capacity + 1, weights.min()):
        blocks[capacity + space] = (
            blocks[capacity + space - weights] + values[:, None]
        ).max(axis=0, initial=0)
    counts = np.zeros(len(weights), np.int64)
    space = capacity
    while dp[capacity + space] > 0:
        item = (dp[capacity + space - weights] + values).argmax()
        counts[item] += 1
        space -= weights[item]
    return counts


class _Plan:
    def __init__(self, capacity: int):
        self.placements: list[Placement] = []
        self.placed: Counter[int] = Counter()
        self._capacity = capacity
        self._sequences = 0
        self._runs_by_room: list[list[_Run]] = [[] for _ in range(capacity + 1)]

    def substitute(
        self, slot_groups: list[deque[tuple[int, int]]], num_sequences: int
    ) -> None:
        """Allocate sequences for one configuration and fill each slot with pieces from its group."""
        runs = [self._open(num_sequences)]
        for group in slot_groups:
            filled_runs = []
            while runs and group:
                length, count = group.popleft()
                filled_run, remaining_run = self._place(
                    runs.pop(), length, count, per_sequence=1
                )
                filled_runs.append(filled_run)
                if remaining_run.sequences:
                    runs.append(remaining_run)
                if count > filled_run.sequences:
                    group.appendleft((length, count - filled_run.sequences))
            runs += filled_runs
        self._shelve(*runs)

    def best_fit(self, length: int, count: int) -> None:
        """Place each piece in the fullest sequence with enough free space, or in a new one if there is none."""
        space = length
        while count:
            while space < self._capacity and not self._runs_by_room[space]:
                space += 1
            per_sequence = min(space // length, count)
            run = (
                self._runs_by_room[space].pop()
                if self._runs_by_room[space]
                else self._open(count // per_sequence)
            )
            filled_run, remaining_run = self._place(run, length, count, per_sequence)
            self._shelve(filled_run, remaining_run)
            count -= filled_run.sequences * per_sequence

    def _open(self, num_sequences: int) -> _Run:
        self._sequences += num_sequences
        return _Run(self._sequences - num_sequences, num_sequences, 0)

    def _place(
        self, run: _Run, length: int, count: int, per_sequence: int
    ) -> tuple[_Run, _Run]:
        """Place up to ``count`` pieces in a run and return its filled and remaining sequences as two runs."""
        num_filled = min(run.sequences, count // per_sequence)
        num_pieces = num_filled * per_sequence
        self.placements.append(
            Placement(
                length,
                self.placed[length],
                num_pieces,
                run.first,
                per_sequence,
                run.used,
            )
        )
        self.placed[length] += num_pieces
        filled_run = _Run(run.first, num_filled, run.used + length * per_sequence)
        return filled_run, _Run(
            run.first + num_filled, run.sequences - num_filled, run.used
        )

    def _shelve(self, *runs: _Run) -> None:
        for run in runs:
            if run.sequences:
                self._runs_by_room[self._capacity - run.used].append(run)
