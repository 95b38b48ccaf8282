"""Re-Pair grammar compression for multiple sequences, which repeatedly replaces the most frequent symbol pair.

See Larsson and Moffat, "Off-line dictionary-based compression" (2000).
"""

from collections import defaultdict
from collections.abc import Sequence
from heapq import heappop, heappush
from typing import NamedTuple

Pair = tuple[int, int]


class Grammar(NamedTuple):
    """A grammar with one root per sequence. Rule ``i`` expands symbol ``num_terminals + i`` to two earlier symbols."""

    rules: list[Pair]
    roots: list[int]


def compress(sequences: Sequence[Sequence[int]], num_terminals: int) -> Grammar:
    """Build a grammar for non-empty sequences of symbols less than ``num_terminals``.

    Once no pair occurs twice, the remaining symbols of each sequence are merged pairwise into a balanced tree.
    """
    text, rules = _LinkedText(sequences), {}

    def get_or_create_symbol(pair: Pair) -> int:
        return rules.setdefault(pair, num_terminals + len(rules))

    while pair := text.most_frequent():
        text.replace(pair, get_or_create_symbol(pair))

    roots = []
    for symbols in text.sequences():
        while len(symbols) > 1:
            symbols = [
                *map(get_or_create_symbol, zip(symbols[::2], symbols[1::2])),
                *symbols[len(symbols) // 2 * 2 :],
            ]
        roots += symbols
    return Grammar(list(rules), roots)


class _LinkedText:
    """A doubly linked list of sequences delimited by ``None`` sentinels, with an index of each pair's positions."""

    def __init__(self, sequences: Sequence[Sequence[int]]):
        self.symbols: list[int | None] = [None]
        self.starts = []
        for sequence in sequences:
            self.starts.append(len(self.symbols))
            self.symbols += [*sequence, None]
        size = len(self.symbols)
        self.before = list(range(-1, size - 1))
        self.after = list(range(1, size + 1))
        self.places: dict[Pair, set[int]] = defaultdict(set)
        self.queue: list[tuple[int, Pair]] = []
        self._enqueue({self._note(pos) for pos in range(size - 1)})

    def most_frequent(self) -> Pair | None:
        """Return the most frequent pair, or ``None`` if none repeats. Heap counts may be too high, never too low."""
        while self.queue:
            neg_count, pair = heappop(self.queue)
            if len(self.places[pair]) == -neg_count:
                return pair
            self._enqueue({pair})
        return None

    def replace(self, pair: Pair, symbol: int) -> None:
        """Replace ``pair`` with ``symbol`` from left to right, skipping overlapping occurrences."""
        new_pairs = set()
        for pos in sorted(self.places[pair]):
            if pos in self.places[pair]:
                left, removed = self.before[pos], self.after[pos]
                for affected in (left, pos, removed):
                    self.places[self._pair(affected)].discard(affected)
                right = self.after[removed]
                self.symbols[pos], self.after[pos], self.before[right] = (
                    symbol,
                    right,
                    pos,
                )
                new_pairs |= {self._note(left), self._note(pos)}
        self._enqueue(new_pairs)

    def sequences(self) -> list[list[int]]:
        sequences = [[] for _ in self.starts]
        for sequence, pos in zip(sequences, self.starts):
            while self.symbols[pos] is not None:
                sequence.append(self.symbols[pos])
                pos = self.after[pos]
        return sequences

    def _pair(self, pos: int) -> Pair:
        return self.symbols[pos], self.symbols[self.after[pos]]

    def _note(self, pos: int) -> Pair:
        pair = self._pair(pos)
        if None not in pair:
            self.places[pair].add(pos)
        return pair

    def _enqueue(self, pairs: set[Pair]) -> None:
        for pair in pairs:
            if len(self.places[pair]) > 1:
                heappush(self.queue, (-len(self.places[pair]), pair))
