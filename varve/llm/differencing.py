"""Pack sequence lengths into balanced windows using the Karmarkar-Karp largest differencing method."""

from collections.abc import Iterable, Sequence
from heapq import heapify, heappop, heappush
from itertools import count
from math import ceil
from typing import NamedTuple


class Piece(NamedTuple):
    """A slice of ``length`` tokens from the item at index ``item``, beginning at offset ``start``."""

    item: int
    start: int
    length: int


class Window(NamedTuple):
    load: int
    pieces: list[Piece]

    def joined(self, other: "Window") -> "Window":
        return Window(self.load + other.load, self.pieces + other.pieces)


# A partial partition stores only its non-empty windows, so the cost of a merge scales with its smaller side.
Partition = list[Window]


def alone(piece: Piece) -> Partition:
    return [Window(piece.length, [piece])]


def balance_partitions(partitions: Iterable[Partition], num_windows: int) -> Partition:
    """Merge partial partitions into a single partition of at most ``num_windows`` balanced windows.

    Repeatedly merges the two partitions with the largest spread between their maximum and minimum load,
    pairing the heaviest windows of one with the lightest of the other so that the imbalances offset.
    """
    tiebreaker = count()

    def make_queue_entry(heap: Partition, max_load: int) -> tuple:
        min_load = heap[0].load if len(heap) == num_windows else 0
        return min_load - max_load, next(tiebreaker), max_load, heap

    queue = [
        make_queue_entry(sorted(partition), max(partition).load)
        for partition in partitions
    ]
    heapify(queue)
    while len(queue) > 1:
        (_, _, max_load, merged), (_, _, other_max_load, other) = heappop(
            queue
        ), heappop(queue)
        if len(merged) < len(other):
            merged, other = other, merged
        # The heavier windows on each side pair with empty ones, so only the lightest need to be combined.
        overlap = range(len(merged) + len(other) - num_windows)
        lightest = [heappop(merged) for _ in overlap]
        other_lightest = [heappop(other) for _ in overlap]
        for window in [*other, *map(Window.joined, lightest, reversed(other_lightest))]:
            heappush(merged, window)
            max_load = max(max_load, window.load)
        heappush(queue, make_queue_entry(merged, max(max_load, other_max_load)))
    return queue[0][-1] if queue else []


def pack_lengths(
    lengths: Sequence[int], capacity: int, max_padding: float
) -> list[list[Piece]]:
    """Pack items of the given lengths into windows of at most ``capacity`` tokens.

    Long items are first split into full windows. The remainders are balanced across the minimum number of
    windows, and more are added while any window overflows. Only when adding windows would exceed the
    ``max_padding`` fraction is the overflow split off instead and repacked as separate pieces.
    """
    full_windows, remainders = [], []
    for item, length in enumerate(lengths):
        remainder = length % capacity
        full_windows += [
            [Piece(item, start, capacity)]
            for start in range(0, length - remainder, capacity)
        ]
        if remainder:
            remainders.append(alone(Piece(item, length - remainder, remainder)))

    num_windows = ceil(sum(lengths) / capacity) - len(full_windows)
    max_windows = num_windows + int(max_padding * (num_windows + len(full_windows)))
    partition = balance_partitions(remainders, num_windows)
    while overflow := sum(max(0, window.load - capacity) for window in partition):
        if num_windows < max_windows:
            num_windows = min(max_windows, num_windows + ceil(overflow / capacity))
            partition = balance_partitions(remainders, num_windows)
        else:
            partition = balance_partitions(
                _trim_to_capacity(partition, capacity), num_windows
            )
    return full_windows + [window.pieces for window in partition]


def _trim_to_capacity(partition: Partition, capacity: int) -> list[Partition]:
    """Return the partition trimmed to ``capacity``, followed by a singleton partition for each overflow piece."""
    trimmed, overflow = [], []
    for window in partition:
        remaining, pieces = capacity, []
        for item, start, length in window.pieces:
            if fit_length := min(length, remaining):
                pieces.append(Piece(item, start, fit_length))
            if fit_length < length:
                overflow.append(
                    alone(Piece(item, start + fit_length, length - fit_length))
                )
            remaining -= fit_length
        trimmed.append(Window(capacity - remaining, pieces))
    return [trimmed, *overflow]
