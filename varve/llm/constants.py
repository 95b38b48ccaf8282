"""Constant propagation over the assignments in a text.

Values are never materialised, since repeated self-concatenation would exhaust memory. Each value is represented by
a fixed-size summary, and the summary of a concatenation is computed from the summaries of its parts.
"""

import re
from dataclasses import dataclass, field
from enum import Enum
from typing import NamedTuple, Self

import regex

PLAIN_WORDS_RE = re.compile(r"(?:[^\W\d]|[ .!?-])*+")

# Dummy values. The last alternative matches code between two string literals that was misparsed as a string.
DUMMY_VALUE_RE = re.compile(
    r"(?i)none|null|nil|true|false|string|required|todo|example|your[ _-].*|<.*>|\[.*\]|(.)\1{3,}+"
    r"|(?: [+.]|,) [\w.$()]+(?: [+.]|,) "
)

# Variable interpolation syntaxes. Those outside the ``sure`` group are ambiguous: they can occur by chance in passwords.
PLACEHOLDER_RE = regex.compile(
    r"""(?P<sure> [$#]\{ (?P<name>[\w.-]++) (?: :[-=]?+ (?P<default>[^{}]*+) )? \}
                | \{\{[ ]? (?P<name>[\w.-]++) [ ]?\}\} )
      | \$(?P<name>\w++) | \{(?P<name>[\w.-]++)\} | %(?P<name>[\w.-]++)%""",
    regex.VERBOSE,
)

# An operand is a variable, an unquoted literal, a quoted literal or a template string.
Form = Enum("Form", "NAME BARE QUOTED TEMPLATE")


class Operand(NamedTuple):
    text: str
    start: int
    form: Form

    @property
    def end(self) -> int:
        return self.start + len(self.text)

    def part(self, start: int, end: int | None = None) -> Self:
        return Operand(self.text[start:end], self.start + start, self.form)


class ValueSummary(NamedTuple):
    """A value's ``length``, a bitmask of its bytes, and whether its parts are all plain words or all dummy values."""

    length: float = 0.0
    alphabet: int = 0
    is_words: bool = True
    is_stand_in: bool = True

    @classmethod
    def of(cls, text: str) -> Self:
        alphabet = sum(1 << byte for byte in set(text.encode()))
        return cls(
            float(len(text)),
            alphabet,
            bool(PLAIN_WORDS_RE.fullmatch(text)),
            bool(DUMMY_VALUE_RE.fullmatch(text)),
        )

    def joined(self, other: Self) -> Self:
        flags = self.is_words and other.is_words, self.is_stand_in and other.is_stand_in
        return ValueSummary(
            self.length + other.length, self.alphabet | other.alphabet, *flags
        )


@dataclass(eq=False)
class Assignment:
    """A parsed assignment. ``fold_constants`` populates its ``value``, its own ``literals`` and its ``sources``."""

    name: str
    operator: str
    operands: list[Operand]
    value: ValueSummary = ValueSummary()
    literals: list[Operand] = field(default_factory=list)
    sources: list[Self] = field(default_factory=list)


def fold_constants(assignments: list[Assignment]) -> list[Assignment]:
    """Resolve variable references to their most recently assigned values, updating the assignments in place.

    A second pass reuses the bindings from the first, since configuration may contain forward references.
    """
    bindings: dict[str, Assignment] = {}
    for assignment in 2 * assignments:
        previous = bindings.get(assignment.name)
        is_append = (
            assignment.operator in ("+=", ".=")
            and previous
            and _precedes(previous, assignment)
        )
        assignment.sources, assignment.literals = [previous] if is_append else [], []
        for operand in assignment.operands:
            names, literals = _resolve_operand(operand, bindings)
            assignment.sources += [bindings[name] for name in names if name in bindings]
            assignment.literals += [literal for literal in literals if literal.text]
        value = ValueSummary()
        for source in assignment.sources:
            value = value.joined(source.value)
        for literal in assignment.literals:
            value = value.joined(ValueSummary.of(literal.text))
        assignment.value, bindings[assignment.name] = value, assignment
    return assignments


def _precedes(left: Assignment, right: Assignment) -> bool:
    return left.operands[0].start < right.operands[0].start


def _resolve_operand(
    operand: Operand, bindings: dict[str, Assignment]
) -> tuple[list[str], list[Operand]]:
    """Return an operand's referenced variables and its literals, ignoring plain words around placeholders."""
    if operand.form is Form.NAME or (
        operand.form is Form.BARE and operand.text in bindings
    ):
        return [operand.text], []
    names, defaults, static_parts, last_end = [], [], [], 0
    for match in PLACEHOLDER_RE.finditer(operand.text):
        if (
            match["sure"]
            or match["name"] in bindings
            or operand.form is Form.TEMPLATE
            or match[0] == operand.text
        ):
            names.append(match["name"])
            defaults += [operand.part(*span) for span in match.spans("default")]
            static_parts.append(operand.part(last_end, match.start()))
            last_end = match.end()
    if not names:
        return [], [operand]
    return names, defaults + [
        part
        for part in (*static_parts, operand.part(last_end))
        if not PLAIN_WORDS_RE.fullmatch(part.text)
    ]
