"""Bin packing over a histogram of lengths, using the configuration linear program (Gilmore and Gomory, 1961).

A *pattern* is one way to fill a bin (a sequence). The LP chooses how often to use each pattern to cover all items with
the fewest bins. It is solved by multiplicative weights: a length's dual price rises while its demand exceeds its
slots, and a pattern's usage rises while the total price of its items exceeds the cost of one bin. New patterns come
from a knapsack over the prices (column generation). The solution is then rounded, and the few remaining items are
packed by best-fit decreasing.

Time and memory depend on the capacity, not on the number of items.
"""

from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Mapping
from itertools import chain

import numpy as np

from tillstream.llm.arrays import parent_indices

# (length, copies) pairs, longest first.
Pattern = tuple[tuple[int, int], ...]
Plan = Counter[Pattern]

# The solver stops when the optimality gap is within this tolerance, or after this many pricing rounds.
TOLERANCE = 0.005
PRICING_ROUNDS = 40
# Only this many of the most used patterns are kept between rounds. The knapsack can regenerate any that are dropped.
POOL_PATTERNS = 20_000

_WEIGHT_STEPS = 30
_PRICE_RATE = 0.02
_FIRST_USE = 0.05
_DRAWS = 8
_SLACK = 0.2
_LEAST_ROUNDED_UP = 0.2


def build_cutting_plan(histogram: Mapping[int, int], capacity: int) -> Plan:
    """Return how many times to use each pattern so that every item has exactly one slot."""
    remaining = Counter(histogram)
    return (
        _round_plan(solve_lp_relaxation(histogram, capacity), remaining)
        + best_fit_decreasing(remaining, capacity)
        if remaining
        else Counter()
    )


def solve_lp_relaxation(
    histogram: Mapping[int, int], capacity: int
) -> dict[Pattern, float]:
    """Approximately solve the LP relaxation, and return each pattern's fractional usage."""
    demand = np.zeros(capacity + 1)
    demand[list(histogram)] = list(histogram.values())
    price = np.where(demand > 0, np.arange(capacity + 1) / capacity, 0)
    random = np.random.default_rng(0)
    slots = np.zeros(capacity + 1)
    lower_bound = 0
    pool: dict[Pattern, float] = {}
    for _ in range(PRICING_ROUNDS):
        unmet_demand = np.maximum(demand - slots, 0) + demand / 1000
        price[demand > 0] = _isotonic_regression(price[demand > 0], demand[demand > 0])
        best_value = _solve_knapsack(price)
        candidates = _generate_patterns(
            price, best_value, unmet_demand / unmet_demand.sum(), random
        )
        # No bin is worth more than the best pattern, so total item value over that value is a lower bound on bins.
        lower_bound = max(lower_bound, demand @ price / best_value[capacity])

        initial_usage = {
            pattern: _FIRST_USE
            * min(histogram[size] / count for size, count in pattern)
            for pattern in candidates
        }
        pool = initial_usage | dict(Counter(pool).most_common(POOL_PATTERNS))
        usage = np.fromiter(pool.values(), float)
        pattern_idx = parent_indices(np.fromiter(map(len, pool), np.int64))
        length, copies = (
            np.fromiter(chain.from_iterable(chain(*pool)), np.int64)
            .reshape(-1, 2)
            .T.copy()
        )
        for _ in range(_WEIGHT_STEPS):
            slots = np.bincount(length, copies * usage[pattern_idx], capacity + 1)
            demand_ratio = demand / np.maximum(slots, 1e-9)
            usage = np.maximum(
                usage
                * np.bincount(pattern_idx, copies * (price * demand_ratio)[length]),
                1e-6,
            )
            price *= demand_ratio**_PRICE_RATE
        pool = dict(zip(pool, usage.tolist(), strict=True))
        if (
            usage.sum() + np.maximum(demand - slots, 0) @ price
            <= (1 + TOLERANCE) * lower_bound
        ):
            break
    return pool


def best_fit_decreasing(histogram: Mapping[int, int], capacity: int) -> Plan:
    """Pack items longest first, each into the fullest bin that fits it. Identical bins are processed together."""
    bins: list[tuple[int, Pattern, int]] = [(capacity, (), sum(histogram.values()))]
    for length, count in sorted(histogram.items(), reverse=True):
        while count:
            free_space, pattern, available = bins.pop(bisect_left(bins, (length,)))
            copies = min(free_space // length, count)
            num_bins = min(available, count // copies)
            count -= num_bins * copies
            insort(
                bins,
                (free_space - copies * length, (*pattern, (length, copies)), num_bins),
            )
            if num_bins < available:
                insort(bins, (free_space, pattern, available - num_bins))
    plan: Plan = Counter()
    for _, pattern, num_bins in bins:
        plan[pattern] += num_bins
    del plan[()]
    return plan


def _isotonic_regression(prices: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Pool adjacent violators to make prices non-decreasing in length. A monotone optimum exists, so dips are noise."""
    pools: list[tuple[float, float, int]] = []
    for price, weight in zip(prices.tolist(), weights.tolist(), strict=True):
        size = 1
        while pools and pools[-1][0] > price:
            prev_price, prev_weight, prev_size = pools.pop()
            price = (price * weight + prev_price * prev_weight) / (weight + prev_weight)
            weight, size = weight + prev_weight, size + prev_size
        pools.append((price, weight, size))
    return np.array([price for price, _, size in pools for _ in range(size)])


def _solve_knapsack(price: np.ndarray) -> np.ndarray:
    """Solve the unbounded knapsack problem, and return the maximum total price for every capacity."""
    best_value = np.zeros(len(price))
    for capacity in range(1, len(price)):
        best_value[capacity] = (
            price[1 : capacity + 1] + best_value[capacity - 1 :: -1]
        ).max()
    return best_value


def _generate_patterns(
    price: np.ndarray,
    best_value: np.ndarray,
    unmet_share: np.ndarray,
    random: np.random.Generator,
) -> list[Pattern]:
    """Generate high-value patterns for each length by backtracking through the `_solve_knapsack` table.

    Choices that lose only a fraction of the best pattern's gain are treated as ties, with exact fits preferred.
    Several are sampled, weighted by the ``unmet_share`` of their lengths and of those that would follow. Otherwise all
    patterns would compete for the same few items.
    """
    capacity = len(price) - 1
    lengths = np.flatnonzero(unmet_share)
    slack = _SLACK * max(best_value[capacity] - 1, 1e-9)
    can_fill = np.arange(capacity + 1) == 0
    total_weight = np.ones(capacity + 1)
    choices = [[0] * _DRAWS] * (capacity + 1)
    for free_space in range(lengths[0], capacity):
        values = price[1 : free_space + 1] + best_value[free_space - 1 :: -1]
        candidates = 1 + np.flatnonzero(
            (values >= best_value[free_space] - slack)
            & (unmet_share[1 : free_space + 1] > 0)
        )
        if len(exact_fits := candidates[can_fill[free_space - candidates]]):
            can_fill[free_space], candidates = True, exact_fits
        cum_weights = np.cumsum(
            unmet_share[candidates] * total_weight[free_space - candidates]
        )
        total_weight[free_space] = max(cum_weights[-1], 1e-100)
        choices[free_space] = candidates[
            np.searchsorted(cum_weights, cum_weights[-1] * random.random(_DRAWS))
        ].tolist()

    def complete_pattern(sample_idx: int, length: int) -> Pattern:
        items, free_space = [length], capacity - length
        while choice := choices[free_space][sample_idx % _DRAWS]:
            items.append(choice)
            free_space -= choice
        return tuple(sorted(Counter(items).items(), reverse=True))

    volume = unmet_share * np.arange(capacity + 1)
    first_lengths = [
        *lengths.tolist(),
        *random.choice(capacity + 1, capacity // 2, p=volume / volume.sum()).tolist(),
    ]
    return list(
        dict.fromkeys(
            complete_pattern(*indexed_length)
            for indexed_length in enumerate(first_lengths)
        )
    )


def _round_plan(lp_solution: Mapping[Pattern, float], remaining: Counter[int]) -> Plan:
    """Round usage down, then up by largest remainder while items remain. Subtracts packed items from ``remaining``."""
    rounded_down = [
        (pattern, int(usage)) for pattern, usage in lp_solution.items() if usage >= 1
    ]
    remainders = Counter(
        {
            pattern: usage % 1
            for pattern, usage in lp_solution.items()
            if usage % 1 > _LEAST_ROUNDED_UP
        }
    )
    plan: Plan = Counter()
    for pattern, target_bins in rounded_down + [
        (pattern, 1) for pattern, _ in remainders.most_common()
    ]:
        if num_bins := min(
            target_bins, *(remaining[length] // copies for length, copies in pattern)
        ):
            plan[pattern] += num_bins
            remaining.subtract(
                {length: num_bins * copies for length, copies in pattern}
            )
    return plan
