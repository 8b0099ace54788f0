"""Bin packing over a histogram of lengths, using the configuration linear program (LP).

A configuration, or pattern, is one way to fill a bin. The LP chooses how often to use each pattern
to cover all items with the fewest bins. Its size depends on the bin capacity, not the item count.
"""

from collections import Counter, defaultdict

import numpy as np

BinPattern = tuple[int, ...]

_PRICE_TOLERANCE = 0.01
# Initial prices are slightly superlinear in length, because long items are harder to place.
_LONG_ITEM_PREMIUM = 1.1


def plan_bins(histogram: np.ndarray, step: float = 0.1) -> Counter[BinPattern]:
    """Return the bin count per pattern that packs exactly histogram[n] items of each length n.

    The bin capacity is the histogram's last index. The fractional solution is rounded down, and the
    remaining items are packed with best-fit decreasing.
    """
    remaining, bins = histogram.copy(), Counter()
    usage = solve_fractional_cover(histogram, step)
    for pattern in sorted(usage, key=lambda p: (sum(p), p), reverse=True):
        counts = Counter(pattern)
        num_bins = min(
            int(usage[pattern]), *(remaining[n] // count for n, count in counts.items())
        )
        if num_bins:
            bins[pattern] = int(num_bins)
            np.subtract.at(remaining, list(pattern), num_bins)
    return _pack_best_fit(bins, remaining)


def solve_fractional_cover(
    histogram: np.ndarray, step: float
) -> dict[BinPattern, float]:
    """Solve the LP approximately using multiplicative weights (Garg and Könemann, 2007).

    Each length has a price, and a knapsack solver finds the most valuable patterns at those prices.
    Each update uses a pattern to cover up to a `step` fraction of the demand for its lengths, then
    decays their prices exponentially in the fraction covered. Fully covered lengths have price 0.
    """
    demand = histogram.astype(float)
    usage = defaultdict(float)
    remaining = demand.copy()
    prices = np.arange(len(demand)) ** _LONG_ITEM_PREMIUM * (demand > 0)
    while prices.any():
        values, choices = _solve_knapsack(prices)
        # Reuse one knapsack solution for every length whose best pattern is near-optimal.
        threshold = values[-1] * (1 - _PRICE_TOLERANCE)
        for length in np.flatnonzero(
            (prices > 0) & (prices + values[::-1] >= threshold)
        )[::-1]:
            pattern = _complete_pattern(int(length), choices)
            lengths, counts = np.unique(pattern, return_counts=True)
            while prices[lengths].all() and prices[lengths] @ counts >= threshold:
                max_items = np.minimum(
                    remaining[lengths], np.maximum(step * demand[lengths], 1)
                )
                num_bins = (max_items / counts).min()
                usage[pattern] += num_bins
                remaining[lengths] -= num_bins * counts
                has_demand = remaining[lengths] > 1e-9 * demand[lengths]
                prices[lengths] *= (
                    np.exp(-num_bins * counts / demand[lengths]) * has_demand
                )
    return usage


def _solve_knapsack(prices: np.ndarray) -> tuple[np.ndarray, list[int]]:
    """Return each capacity's optimal value and one item length in its solution (0 if none)."""
    values = np.zeros(len(prices))
    choices = [0] * len(prices)
    for capacity in range(1, len(prices)):
        candidates = prices[1 : capacity + 1] + values[capacity - 1 :: -1]
        best = int(candidates.argmax())
        values[capacity] = candidates[best]
        choices[capacity] = (
            best + 1 if prices[best + 1] else choices[capacity - best - 1]
        )
    return values, choices


def _complete_pattern(length: int, choices: list[int]) -> BinPattern:
    """Reconstruct the most valuable pattern that contains an item of `length`."""
    lengths = [length]
    free_space = len(choices) - 1 - length
    while choices[free_space]:
        lengths.append(choices[free_space])
        free_space -= choices[free_space]
    return tuple(sorted(lengths, reverse=True))


def _pack_best_fit(
    bins: Counter[BinPattern], remaining: np.ndarray
) -> Counter[BinPattern]:
    capacity = len(remaining) - 1
    bins_by_space = [[] for _ in remaining]
    for pattern, num_bins in bins.items():
        bins_by_space[capacity - sum(pattern)].append((pattern, num_bins))
    bins_by_space[capacity].append(((), int(remaining.sum())))

    for length in range(capacity, 0, -1):
        num_items = int(remaining[length])
        while num_items:
            space = next(
                space for space in range(length, capacity + 1) if bins_by_space[space]
            )
            pattern, num_bins = bins_by_space[space].pop()
            per_bin = min(space // length, num_items)
            used = min(num_bins, num_items // per_bin)
            bins_by_space[space - per_bin * length].append(
                (pattern + (length,) * per_bin, used)
            )
            if used < num_bins:
                bins_by_space[space].append((pattern, num_bins - used))
            num_items -= used * per_bin

    packed_bins = Counter()
    for bucket in bins_by_space[:capacity]:
        for pattern, num_bins in bucket:
            packed_bins[tuple(sorted(pattern, reverse=True))] += num_bins
    return packed_bins
