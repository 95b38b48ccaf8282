"""Text spans reported by scanners. Offsets are in code points, and end offsets are exclusive."""

from collections.abc import Iterable, Sequence
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

SPANS_SCHEMA = "array<struct<kind: string, start: int, end: int, by_pattern: boolean>>"
ARROW_SPANS_TYPE = pa.list_(
    pa.struct(
        [
            ("kind", pa.string()),
            ("start", pa.int32()),
            ("end", pa.int32()),
            ("by_pattern", pa.bool_()),
        ]
    )
)


class Span(NamedTuple):
    """A detected span. ``by_pattern`` is true for a regex match and false for a span from a model or parser."""

    kind: str
    start: int
    end: int
    by_pattern: bool


def merge_spans(
    pattern_spans: Iterable[Span], extra_spans: Iterable[Span], kinds: Sequence[str]
) -> list[Span]:
    """Merge spans by start and kind, dropping ``extra_spans`` covered by a pattern match of the same kind."""
    merged, match_end_by_kind = [], {}
    for span in sorted(
        [*pattern_spans, *extra_spans],
        key=lambda span: (span.start, kinds.index(span.kind)),
    ):
        if span.by_pattern:
            match_end_by_kind[span.kind] = span.end
        if span.by_pattern or span.end > match_end_by_kind.get(span.kind, 0):
            merged.append(span)
    return merged


def redact(text: str, spans: Iterable[tuple[int, int]], mask: str) -> str:
    """Replace each (start, end) span with ``mask``. Overlapping or adjacent spans share a single mask."""
    parts, cursor = [], 0
    for start, end in sorted(spans):
        if start > cursor or not parts:
            parts += [text[cursor:start], mask]
        cursor = max(cursor, end)
    return "".join([*parts, text[cursor:]])


def format_spans(spans: Column | str, label_field: str = "kind") -> Column:
    """Format an array of spans as a comma-separated string of ``kind:start:end`` entries."""
    return F.array_join(
        F.transform(
            spans,
            lambda span: F.concat_ws(":", span[label_field], span.start, span.end),
        ),
        ",",
    )
