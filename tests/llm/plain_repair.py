"""Reference implementation of conversation repair, without grammar compression or transfer matrices."""

import re
from heapq import heappop, heappush
from itertools import pairwise

from varve.llm.transfer import EditCosts


def reference_violations(turns):
    """Return the first violation that applies to each (role, text) turn."""
    violations, seen = [], set()
    for role, text in turns:
        last_char = text.rstrip(" \t\n\x0b\x0c\r")[-1:]
        is_duplicate = (role, text) in seen
        violations.append(
            "blank"
            if not last_char
            else (
                "duplicate"
                if is_duplicate
                else "none" if last_char in ".!?" else "truncated"
            )
        )
        seen.add((role, text))
    return violations


def brute_force_repair(turns, costs=EditCosts()):
    """Search edit sequences in (cost, audit) order and return the first valid repair as (cost, audit, turns)."""
    violations = reference_violations(turns)
    queue = [(0, "", 0, ())]
    visited = set()
    while True:
        cost, audit, position, repaired = heappop(queue)
        initials = "".join(role[:1] or "?" for role, _ in repaired)
        if (
            not re.fullmatch("s?(ua)*u?", initials)
            or (position, initials[-1:]) in visited
        ):
            continue
        if position == len(turns) and re.fullmatch("(s?(ua)+)?", initials):
            return cost, audit, list(repaired)
        visited.add((position, initials[-1:]))
        edits = [(costs.insert, "I", 0, [(role, "")]) for role in ("user", "assistant")]
        if position < len(turns):
            edits.append((costs.delete, "D", 1, []))
            if violations[position] in ("none", "truncated"):
                penalty = costs.truncated * (violations[position] == "truncated")
                edits.append((penalty, "K", 1, [turns[position]]))
                edits += [
                    (costs.rerole + penalty, "R", 1, [(role, turns[position][1])])
                    for role in ("user", "assistant")
                ]
        for edit_cost, edit_code, consumed, emitted in edits:
            heappush(
                queue,
                (
                    cost + edit_cost,
                    audit + edit_code,
                    position + consumed,
                    (*repaired, *emitted),
                ),
            )


def reference_report(numbered_turns):
    """Compute the expected report for one conversation's (turn, role, text) rows.

    Returns the gap count, violation counts, invalid transition count, cost, audit string and repaired turns.
    """
    sorted_turns = sorted(
        numbered_turns, key=lambda row: (row[0] is not None, row[0] or 0, *row[1:])
    )
    turn_numbers = {turn for turn, *_ in sorted_turns} - {None}
    turns = [tuple(row[1:]) for row in sorted_turns]
    gaps = (
        max(turn_numbers) - min(turn_numbers) + 1 - len(turn_numbers)
        if turn_numbers
        else 0
    )
    invalid_transitions = sum(
        prev[0][:1] + curr[0][:1] not in ("su", "ua", "au")
        for prev, curr in pairwise(turns)
    )
    return (
        gaps,
        *map(reference_violations(turns).count, ("blank", "duplicate", "truncated")),
        invalid_transitions,
        *brute_force_repair(turns),
    )
