"""Minimum-cost edits that make a conversation well formed, computed as min-plus products over a grammar.

A well-formed conversation is either empty, or an optional system turn followed by one or more user/assistant
pairs. A four-state automaton accepts these conversations. Each sequence of turns has a transfer matrix holding the
minimum-cost edits between each pair of states. The matrix of a grammar rule is the product of its two symbols'
matrices, and is computed once regardless of how many conversations use the rule.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import product
from typing import Any, NamedTuple

from varve.llm.re_pair import compress

# Role initials (? is any other role) and turn defect types. Each combination is a terminal symbol.
ROLE_INITIALS = "sua?"
DEFECT_TYPES = ("none", "blank", "duplicate", "truncated")
TERMINALS = list(product(ROLE_INITIALS, DEFECT_TYPES))
END_SYMBOL = len(TERMINALS)

START, AFTER_SYSTEM, AFTER_USER, AFTER_ASSISTANT = STATES = range(4)
TRANSITIONS = {
    (START, "s"): AFTER_SYSTEM,
    (START, "u"): AFTER_USER,
    (AFTER_SYSTEM, "u"): AFTER_USER,
    (AFTER_USER, "a"): AFTER_ASSISTANT,
    (AFTER_ASSISTANT, "u"): AFTER_USER,
}

# The role assigned to an inserted or relabelled turn in each state.
EXPECTED_ROLES = ("user", "user", "assistant", "user")


@dataclass(frozen=True)
class EditCosts:
    """The cost of each edit. Keeping a turn is free, but retaining a truncated turn adds the ``truncated`` penalty."""

    rerole: int = 1
    delete: int = 2
    insert: int = 5
    truncated: int = 5

    def __post_init__(self) -> None:
        if min(self.rerole, self.delete, self.truncated) < 0 or self.insert <= 0:
            raise ValueError(
                "no cost may be negative, and an insertion must cost something"
            )


class Path(NamedTuple):
    """The minimum-cost edits ending in ``state``. The edit codes are the leaves of ``rope``, a binary tree."""

    state: int
    cost: int
    rope: Any


# The outgoing paths of each state, sorted lexicographically by edit script.
Matrix = list[list[Path]]


def extend(paths: list[Path], matrix: Matrix) -> list[Path]:
    """Compute one row of a min-plus product.

    No edit script for a sequence is a prefix of another, since each ends with the edit of the last turn. The loops
    therefore visit concatenated scripts in lexicographic order, and ties are broken without materializing them.
    """
    best: dict[int, Path] = {}
    for head in paths:
        for tail in matrix[head.state]:
            cost = head.cost + tail.cost
            if tail.state not in best or cost < best[tail.state].cost:
                best.pop(tail.state, None)
                best[tail.state] = Path(tail.state, cost, (head.rope, tail.rope))
    return list(best.values())


def iter_leaves(rope: Any) -> Iterator:
    """Yield the leaves of a rope from left to right."""
    stack = [rope]
    while stack:
        if isinstance(node := stack.pop(), tuple):
            stack += reversed(node)
        else:
            yield node


def compute_transfer_matrices(
    sequences: Iterable[bytes], costs: EditCosts
) -> dict[bytes, Matrix]:
    """Compute each terminal sequence's matrix. If a sequence ends with ``END_SYMBOL``, all paths end in ``START``."""
    distinct = sorted(set(sequences))
    grammar = compress(distinct, END_SYMBOL + 1)
    matrices = [
        [_build_terminal_paths(state, symbol, costs) for state in STATES]
        for symbol in range(END_SYMBOL + 1)
    ]
    for left, right in grammar.rules:
        matrices.append([extend(paths, matrices[right]) for paths in matrices[left]])
    return {sequence: matrices[root] for sequence, root in zip(distinct, grammar.roots)}


def replay(
    edit_script: str, sequence: bytes, state: int
) -> Iterator[tuple[str, int, str | None]]:
    """Apply an edit script, yielding each output turn's edit code, input turns consumed before it, and new role."""
    consumed = 0
    for edit in edit_script:
        if edit != "D":
            role = None if edit == "K" else EXPECTED_ROLES[state]
            state = TRANSITIONS[
                state, role[0] if role else TERMINALS[sequence[consumed]][0]
            ]
            yield edit, consumed, role
        consumed += edit != "I"


def _build_terminal_paths(state: int, symbol: int, costs: EditCosts) -> list[Path]:
    """Build paths of up to two insertions and one turn's edit. A third insertion would revisit the first's state."""
    candidates = []
    for num_inserts in range(3):
        paths = _iter_edit_paths(state, symbol, costs)
        candidates += [
            Path(
                next_state, cost + num_inserts * costs.insert, "I" * num_inserts + edit
            )
            for next_state, cost, edit in paths
        ]
        state = TRANSITIONS[state, EXPECTED_ROLES[state][0]]
    best = {
        path.state: path
        for path in sorted(
            candidates, key=lambda path: (path.cost, path.rope), reverse=True
        )
    }
    return sorted(best.values(), key=lambda path: path.rope)


def _iter_edit_paths(state: int, symbol: int, costs: EditCosts) -> Iterator[Path]:
    if symbol == END_SYMBOL:
        if state in (START, AFTER_ASSISTANT):
            yield Path(START, 0, "")
        return
    role_initial, defect = TERMINALS[symbol]
    yield Path(state, costs.delete, "D")
    if defect in ("none", "truncated"):
        penalty = costs.truncated if defect == "truncated" else 0
        yield Path(
            TRANSITIONS[state, EXPECTED_ROLES[state][0]], costs.rerole + penalty, "R"
        )
        if (state, role_initial) in TRANSITIONS:
            yield Path(TRANSITIONS[state, role_initial], penalty, "K")
