"""Detect credentials using regex patterns and the variable names that literals are assigned to.

A literal's score is the sensitivity of the most sensitive name it flows into, directly or through other
variables, multiplied by the plausibility of the assigned value as a credential. For example, ``k = "x9!Tq2"``
followed by ``db_pass = k`` is flagged, while ``password_file = "/etc/creds"`` is not.
"""

import math
import re
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from varve.llm.assignments import lex_assignments
from varve.llm.constants import Assignment, Form, fold_constants
from varve.llm.runtime import map_texts
from varve.llm.spans import ARROW_SPANS_TYPE, SPANS_SCHEMA, Span, merge_spans, redact

MIN_SCORE = 0.5

# Maps each span kind to its regex and the minimum length of the capture group, which holds the credential.
PATTERNS = {
    "assign": (
        re.compile(
            r"""(?ai)(?:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
        ),
        6,
    ),
    "access": (re.compile(r"(AKIA[A-Z0-9]+)"), 20),
    "hex": (re.compile(r"([0-9a-f]{24,})"), 24),
}

# Texts that don't match this can be skipped: neither the patterns nor the lexer would find anything.
PREFILTER_PATTERN = r"""[:=]|</|\( ?["']|define|ENV|setenv|AKIA|[0-9a-f]{24}"""

# Keywords in a name that strongly or weakly indicate a credential, and suffixes that indicate only its metadata.
STRONG_KEYWORD_PATTERN = re.compile(
    "password|passwd|passphrase|secret(?!ar)|credential|token(?![a-z])|(?<![a-z])(pwd|pass|bearer)(?![a-z])"
    "|(api|access|private|signing|encryption|master|license|auth|account|client) ?key"
)
WEAK_KEYWORDS = {
    "key",
    "auth",
    "authorization",
    "salt",
    "signature",
    "cookie",
    "session",
    "pin",
    "pw",
}
METADATA_KEYWORDS = {
    *[
        "file",
        "path",
        "dir",
        "url",
        "uri",
        "endpoint",
        "name",
        "id",
        "type",
        "field",
        "label",
        "header",
    ],
    *[
        "length",
        "len",
        "size",
        "count",
        "limit",
        "expiry",
        "ttl",
        "policy",
        "prompt",
        "hint",
        "enabled",
    ],
}


def find_secrets(
    docs: DataFrame,
    text: str = "text",
    output: str = "spans",
    min_score: float = MIN_SCORE,
) -> DataFrame:
    """Add a column with the spans of the secrets in each full text, sorted by start offset and kind.

    Literals scoring at least ``min_score`` are reported as additional ``assign`` spans. Null and empty texts
    have no spans. All rows are preserved, including duplicates, but an existing ``output`` column is replaced.
    There is no length limit on texts or values, and empty input produces empty output.
    """

    def scan_batch(texts: pa.StringArray) -> pa.ListArray:
        spans = [
            scan_text(text, min_score) if is_candidate else []
            for text, is_candidate in _prefilter_texts(texts)
        ]
        return pa.array(spans, ARROW_SPANS_TYPE)

    return docs.withColumn(
        output, map_texts(docs.sparkSession, text, scan_batch, SPANS_SCHEMA)
    )


def redact_secrets(
    docs: DataFrame,
    text: str = "text",
    mask: str = "[SECRET]",
    min_score: float = MIN_SCORE,
) -> DataFrame:
    """Replace each credential value with ``mask``, keeping its name. Null texts and other columns are unchanged."""

    def redact_text(text: str) -> str:
        pattern_spans = [match.span(1) for _, match in _iter_pattern_matches(text)]
        return redact(
            text,
            pattern_spans
            + [(start, end) for start, end, _ in score_literals(text, min_score)],
            mask,
        )

    def redact_batch(texts: pa.StringArray) -> pa.StringArray:
        return pa.array(
            [
                redact_text(text) if is_candidate else text
                for text, is_candidate in _prefilter_texts(texts)
            ],
            pa.string(),
        )

    redacted = map_texts(docs.sparkSession, text, redact_batch, "string")
    return docs.withColumn(text, F.when(F.col(text).isNotNull(), redacted))


def scan_text(text: str, min_score: float = MIN_SCORE) -> list[Span]:
    pattern_spans = [
        Span(kind, *match.span(), True) for kind, match in _iter_pattern_matches(text)
    ]
    literal_spans = [
        Span("assign", start, end, False)
        for start, end, _ in score_literals(text, min_score)
    ]
    return merge_spans(pattern_spans, literal_spans, list(PATTERNS))


def score_literals(
    text: str, min_score: float = MIN_SCORE
) -> Iterator[tuple[int, int, float]]:
    """Return (start, end, score) for each literal that flows into an assignment scoring at least ``min_score``."""
    scores = {
        assignment: sensitivity * _score_value_plausibility(assignment)
        for assignment in fold_constants(lex_assignments(text))
        if (sensitivity := score_name_sensitivity(assignment.name))
    }
    visited, max_score_by_span = set(), {}
    for target, score in sorted(scores.items(), key=lambda item: -item[1]):
        stack = [target] if score >= min_score else []
        while stack:
            if (assignment := stack.pop()) not in visited:
                visited.add(assignment)
                stack += assignment.sources
                for literal in assignment.literals:
                    max_score_by_span.setdefault((literal.start, literal.end), score)
    return ((*span, score) for span, score in max_score_by_span.items())


def score_name_sensitivity(name: str) -> float:
    """Score how likely a name, in any common naming convention, is to hold a credential."""
    words = [word.lower() for word in re.findall(r"[A-Z]+(?![a-z])|[A-Z]?[a-z]+", name)]
    if not words or words[-1] in METADATA_KEYWORDS:
        return 0.0
    return (
        1.0
        if STRONG_KEYWORD_PATTERN.search(" ".join(words))
        else 0.6 if words[-1] in WEAK_KEYWORDS else 0.0
    )


def _score_value_plausibility(assignment: Assignment) -> float:
    """Score a value from 0.5 for any real value up to 1 for a non-word value that can hold 64 bits of entropy."""
    value = assignment.value
    alphabet_size = assignment.value.alphabet.bit_count()
    if value.length < 4 or alphabet_size < 2 or value.is_stand_in:
        return 0.0
    if value.is_words:
        # Treat unquoted words as prose, unless the assignment looks like a .env entry.
        is_env_var = assignment.operator == "=" and assignment.name.isupper()
        return (
            0.5
            if is_env_var
            or all(literal.form is not Form.BARE for literal in assignment.literals)
            else 0.2
        )
    return 0.5 + min(value.length * math.log2(alphabet_size), 64) / 128


def _iter_pattern_matches(text: str) -> Iterator[tuple[str, re.Match]]:
    for kind, (pattern, min_length) in PATTERNS.items():
        yield from (
            (kind, match)
            for match in pattern.finditer(text)
            if len(match[1]) >= min_length
        )


def _prefilter_texts(texts: pa.StringArray) -> Iterator[tuple[str, bool]]:
    """Pair each text with a flag indicating whether it could contain a secret."""
    return zip(
        texts.to_pylist(),
        pc.match_substring_regex(texts, PREFILTER_PATTERN).to_pylist(),
    )
