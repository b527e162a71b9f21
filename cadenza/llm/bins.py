"""Best-fit-decreasing bin packing over a balanced tree of remaining capacities."""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Sequence

import numpy as np

LEAF = 512


class CapacityTree:
    """A two-level tree of (remaining capacity, bin), kept balanced by splitting full leaves."""

    def __init__(self) -> None:
        self.leaves: list[list[tuple[int, int]]] = []
        self.largest: list[tuple[int, int]] = []

    def add(self, remaining: int, bin_id: int) -> None:
        entry = (remaining, bin_id)
        if not self.leaves:
            self.leaves, self.largest = [[entry]], [entry]
            return
        at = min(bisect_left(self.largest, entry), len(self.leaves) - 1)
        leaf = self.leaves[at]
        insort(leaf, entry)
        if len(leaf) > LEAF:
            self.leaves[at: at + 1] = [leaf[: LEAF // 2], leaf[LEAF // 2:]]
            self.largest[at: at + 1] = [leaf[LEAF // 2 - 1], leaf[-1]]
        else:
            self.largest[at] = leaf[-1]

    def _take(self, at: int, place: int) -> tuple[int, int]:
        leaf = self.leaves[at]
        entry = leaf.pop(place)
        if leaf:
            self.largest[at] = leaf[-1]
        else:
            del self.leaves[at], self.largest[at]
        return entry

    def take_tightest(self, size: int) -> tuple[int, int] | None:
        """Remove and return the bin with the least remaining capacity that holds ``size``."""
        at = bisect_left(self.largest, (size, -1))
        if at == len(self.leaves):
            return None
        return self._take(at, bisect_left(self.leaves[at], (size, -1)))

    def take_emptiest(self) -> tuple[int, int]:
        return self._take(len(self.leaves) - 1, -1)


def best_fit_decreasing(sizes: Sequence[int], capacity: int, bins: int | None = None) -> np.ndarray:
    """The bin of each size, largest sizes placed first, each in the tightest bin that holds it.

    Without ``bins``, a size that fits nowhere opens a new bin (a size above the
    capacity has one alone). With ``bins``, exactly that many bins exist, and a
    size that fits nowhere goes to the emptiest one, which then overflows.
    """
    sizes = np.asarray(sizes, np.int64)
    tree, opened = CapacityTree(), bins or 0
    for i in range(opened):
        tree.add(capacity, i)
    out = np.zeros(len(sizes), np.int64)
    for i in np.argsort(-sizes, kind="stable"):
        size = int(sizes[i])
        if (found := tree.take_tightest(size)) is None:
            if bins:
                found = tree.take_emptiest()
            else:
                found, opened = (capacity, opened), opened + 1
        remaining, out[i] = found[0] - size, found[1]
        if remaining > 0 or bins:
            tree.add(remaining, found[1])
    return out
