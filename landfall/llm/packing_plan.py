"""Bin packing over a length histogram. Cost scales with capacity, not with the number of items."""

from collections import Counter, defaultdict

import numpy as np

# Maps each combination of item lengths to the number of sequences that use it.
PackingPlan = Counter[tuple[int, ...]]


def plan_sequences(counts: dict[int, int], capacity: int) -> PackingPlan:
    """Build a packing plan using exact fits where possible and best fit for the remaining items.

    The longest remaining item starts a sequence, and the free space is matched against sums of one,
    two and three lengths. Each combination is repeated as often as the item counts allow.

    When lengths are sparse, triples and pairs can consume short items that later sequences need.
    Plans are therefore also built without them, and the one with the fewest sequences is returned.
    """
    plans = (_build_plan(counts, capacity, max_parts) for max_parts in (3, 2, 1))
    return min(plans, key=Counter.total)


def _build_plan(counts: dict[int, int], capacity: int, max_parts: int) -> PackingPlan:
    sum_index = _SumIndex(counts, capacity, max_parts)
    plan = PackingPlan()
    leftovers = Counter()
    for length in sorted(counts, reverse=True):
        while sum_index.counts[length]:
            lengths = sum_index.fill(length, capacity)
            if lengths is None:
                leftovers[length] = sum_index.take((length,))
            else:
                plan[lengths] += sum_index.take(lengths)
    return plan + best_fit_decreasing(leftovers, capacity)


class _SumIndex:
    """Index of the sums reachable with one, two or three of the remaining items."""

    def __init__(self, counts: dict[int, int], capacity: int, max_parts: int):
        self._most_parts = max_parts
        self.counts = np.zeros(capacity + 1, np.int64)
        self.counts[list(counts)] = list(counts.values())
        present = (self.counts > 0).astype(np.int64)
        # Number of ordered pairs of available lengths per sum. A triple is a length plus a pair.
        self._pairs = np.convolve(present, present)[: capacity + 1]

    def fill(self, length: int, capacity: int) -> tuple[int, ...] | None:
        """Find available copies of ``length`` and a complement that sum to ``capacity``."""
        for copies in range(1, min(capacity // length, self.counts[length]) + 1):
            self.counts[length] -= copies
            complement = self._complement(capacity - copies * length)
            self.counts[length] += copies
            if complement is not None:
                return (length,) * copies + complement
        return None

    def take(self, lengths: tuple[int, ...]) -> int:
        """Consume the combination as many times as possible and return the repeat count."""
        required = Counter(lengths)
        repeats = int(min(self.counts[length] // n for length, n in required.items()))
        for length, n in required.items():
            self.counts[length] -= n * repeats
            if not self.counts[length]:
                self._pairs[length:] -= 2 * (self.counts[:-length] > 0)
                self._pairs[2 * length : 2 * length + 1] -= 1
        return repeats

    def _complement(self, gap: int) -> tuple[int, ...] | None:
        """Find the fewest, most balanced lengths that fill ``gap``, to conserve short items."""
        if gap == 0 or self.counts[gap]:
            return (gap,) if gap else ()
        pair = self._pair(gap) if self._most_parts > 1 else None
        if pair or self._most_parts < 3:
            return pair
        candidates = np.flatnonzero(self.counts[: gap // 3 + 1])[::-1]
        for third in candidates[self._pairs[gap - candidates] > 0].tolist():
            self.counts[third] -= 1
            pair = self._pair(gap - third)
            self.counts[third] += 1
            if pair:
                return (*pair, third)
        return None

    def _pair(self, gap: int) -> tuple[int, int] | None:
        if not self._pairs[gap]:
            return None
        shorter = np.flatnonzero(self.counts[: gap // 2 + 1])
        matches = shorter[self.counts[gap - shorter] > (2 * shorter == gap)].tolist()
        return (gap - matches[-1], matches[-1]) if matches else None


def best_fit_decreasing(counts: dict[int, int], capacity: int) -> PackingPlan:
    """Pack items with best-fit decreasing, updating sequences with identical contents in bulk."""
    by_gap: dict[int, PackingPlan] = defaultdict(PackingPlan)
    for length, remaining in sorted(counts.items(), reverse=True):
        while remaining:
            gap = next(
                (gap for gap in range(length, capacity) if by_gap.get(gap)), capacity
            )
            lengths, num_open = (
                by_gap[gap].popitem() if gap < capacity else ((), remaining)
            )
            copies = min(gap // length, remaining)
            repeats = min(num_open, remaining // copies)
            if lengths and num_open > repeats:
                by_gap[gap][lengths] = num_open - repeats
            by_gap[gap - copies * length][lengths + (length,) * copies] += repeats
            remaining -= copies * repeats
    return PackingPlan(
        {lengths: n for plan in by_gap.values() for lengths, n in plan.items()}
    )
