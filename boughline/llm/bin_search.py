"""Bin packing within one bounded group: best-fit decreasing, followed by swap-based local search."""

from __future__ import annotations

from bisect import bisect_left, insort
from collections import Counter
from heapq import heappop, heappush
from itertools import combinations_with_replacement

import numpy as np


def pack(lengths: list[int], capacity: int) -> list[list[int]]:
    """Pack items into bins and return each bin's item indices. Every length must be between 1 and ``capacity``."""
    return improve_packing(best_fit_decreasing(lengths, capacity), lengths, capacity)


def best_fit_decreasing(lengths: list[int], capacity: int) -> list[list[int]]:
    """Put each item, longest first, into the fullest bin that has room for it."""
    bins: list[list[int]] = []
    open_bins: list[tuple[int, int]] = []
    for item in sorted(range(len(lengths)), key=lengths.__getitem__, reverse=True):
        position = bisect_left(open_bins, (lengths[item], 0))
        free_space, bin_id = (
            open_bins.pop(position)
            if position < len(open_bins)
            else (capacity, len(bins))
        )
        if bin_id == len(bins):
            bins.append([])
        bins[bin_id].append(item)
        if free_space > lengths[item]:
            insort(open_bins, (free_space - lengths[item], bin_id))
    return bins


def improve_packing(
    bins: list[list[int]], lengths: list[int], capacity: int
) -> list[list[int]]:
    """Move and swap items between underfull bins while doing so increases the sum of squared bin loads.

    Each step leaves one of the two bins fuller than either was, consolidating free space until a bin empties.
    The search stops at a local optimum, or as soon as the bin count reaches its lower bound.
    """
    min_bins = max(
        -(-sum(lengths) // capacity), sum(2 * length > capacity for length in lengths)
    )
    if len(bins) <= min_bins:
        return bins
    index = _UnderfullBinIndex(bins, lengths, capacity)
    improved = True
    while improved:
        improved = False
        for bin_id in index.underfull():
            while index.used > min_bins and index.trade(bin_id):
                improved = True
    return [items for items in index.bins if items]


class _UnderfullBinIndex:
    """Index of underfull bins, keyed by the total length of each bundle (one or two items from the same bin)."""

    def __init__(
        self, bins: list[list[int]], lengths: list[int], capacity: int
    ) -> None:
        self.bins = [list(items) for items in bins]
        self.used = len(bins)
        self._lengths, self._capacity = lengths, capacity
        self._fills = [0] * len(bins)
        self._bundles: list[dict[int, tuple[int, ...]]] = [{} for _ in bins]
        self._offers: list[list[tuple[int, int]]] = [[] for _ in range(capacity + 1)]
        self._emptiest_donor = np.full(capacity + 1, capacity)
        for bin_id in range(len(bins)):
            self._offer(bin_id)

    def underfull(self) -> list[int]:
        """Return the IDs of bins that are neither empty nor full, fullest first."""
        bin_ids = (bin_id for bin_id, bundles in enumerate(self._bundles) if bundles)
        return sorted(bin_ids, key=self._fills.__getitem__, reverse=True)

    def trade(self, receiver: int) -> bool:
        """Apply the best swap that increases the load of ``receiver``, and return whether one was found.

        A swap exchanges zero, one or two of its items for one or two items from another bin.
        """
        if not self._bundles[receiver]:
            return False
        receiver_bundles = {0: (), **self._withdraw(receiver)}
        load = self._fills[receiver]
        outgoing_lengths = np.fromiter(receiver_bundles, int)
        deltas = np.arange(1, self._capacity - load + 1)
        gains = deltas * (
            load + deltas - self._emptiest_donor[outgoing_lengths[:, None] + deltas]
        )
        row, column = divmod(int(gains.argmax()), len(deltas))
        if improved := bool(gains[row, column] > 0):
            incoming_length = int(outgoing_lengths[row] + deltas[column])
            _, donor = self._offers[incoming_length][0]
            self._hand_over(self._withdraw(donor)[incoming_length], donor, receiver)
            self._hand_over(receiver_bundles[outgoing_lengths[row]], receiver, donor)
            self._offer(donor)
            self.used -= not self.bins[donor]
        self._offer(receiver)
        return improved

    def _hand_over(self, bundle: tuple[int, ...], source: int, target: int) -> None:
        for length in bundle:
            item = next(
                item for item in self.bins[source] if self._lengths[item] == length
            )
            self.bins[source].remove(item)
            self.bins[target].append(item)

    def _offer(self, bin_id: int) -> None:
        lengths = [self._lengths[item] for item in self.bins[bin_id]]
        load = self._fills[bin_id] = sum(lengths)
        if load == self._capacity:
            return
        counts = Counter(lengths)
        pairs = {
            a + b: (a, b)
            for a, b in combinations_with_replacement(counts, 2)
            if a != b or counts[a] > 1
        }
        self._bundles[bin_id] = pairs | {length: (length,) for length in counts}
        for total in self._bundles[bin_id]:
            heappush(self._offers[total], (load, bin_id))
            self._emptiest_donor[total] = self._offers[total][0][0]

    def _withdraw(self, bin_id: int) -> dict[int, tuple[int, ...]]:
        """Remove a bin's bundles from the index and return them. Stale entries are deleted lazily at the top of a heap."""
        bundles, self._bundles[bin_id] = self._bundles[bin_id], {}
        for total in bundles:
            heap = self._offers[total]
            while heap and not (
                total in self._bundles[heap[0][1]]
                and self._fills[heap[0][1]] == heap[0][0]
            ):
                heappop(heap)
            self._emptiest_donor[total] = heap[0][0] if heap else self._capacity
        return bundles
