"""PII detection using validated regex patterns and a linear-chain CRF over token shapes.

The patterns match well-formed addresses and numbers. The CRF covers what they cannot express: phone numbers in
national formats, spelled-out or accented email addresses, and card numbers with a wrong digit if they are grouped
like a card number or follow a context cue. Any other long number that fails the Luhn check is treated as an ID.
"""

import re
from collections.abc import Iterator
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from varve.llm.crf import BATCH_TOKENS, Crf, feature_keys, train_crf
from varve.llm.hashing import mix64
from varve.llm.runtime import map_texts
from varve.llm.spans import ARROW_SPANS_TYPE, SPANS_SCHEMA, Span, merge_spans, redact
from varve.llm.storage import load_arrays, save_arrays
from varve.llm.tokens import DIGIT, LETTER, TokenizedLines, Tokens, tokenize_lines

# Token-shape n-gram features, each given as (length, start offset relative to the current token).
SHAPE_NGRAMS = (
    (1, 0),
    (2, -1),
    (2, 0),
    (3, -2),
    (3, -1),
    (3, 0),
    (3, -5),
    (3, 2),
    (3, 4),
)
WORD_OFFSETS = (-2, -1, 0, 1)
CONTEXT_TOKENS = 6

CARD_DIGIT_COUNTS = range(12, 20)


def passes_luhn(digits: str) -> bool:
    digit_sums = (
        sum(divmod(int(digit) * (1 + i % 2), 10))
        for i, digit in enumerate(reversed(digits))
    )
    return sum(digit_sums) % 10 == 0


def _extract_digits(found: str) -> str:
    return re.sub("[^0-9]", "", found)


def _is_ipv4_address(found: str) -> bool:
    octets = [octet.lstrip("0") for octet in found.split(".")]
    return len(octets) == 4 and all(
        len(octet) <= 3 and int(octet or 0) <= 255 for octet in octets
    )


# Regex and validator for each PII kind. Where a pattern's suffix is optional, a prefix without it is consumed
# and then rejected by the validator, so that a long run is not rescanned from each of its characters.
PII_PATTERNS = {
    "email": (
        re.compile(r"[A-Za-z0-9._%+-]+(@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+)?"),
        lambda found: "@" in found,
    ),
    "ip": (re.compile(r"[0-9]+((\.[0-9]+){3})?"), _is_ipv4_address),
    "card": (
        re.compile(r"[0-9](?:[ -]?[0-9])++"),
        lambda found: len(_extract_digits(found)) in CARD_DIGIT_COUNTS
        and passes_luhn(_extract_digits(found)),
    ),
    "phone": (
        re.compile(r"\+[0-9][ ().0-9-]+[0-9]"),
        lambda found: 9 <= len(_extract_digits(found)) <= 15,
    ),
}


def match_patterns(text: str) -> Iterator[Span]:
    """Yield each pattern's leftmost non-overlapping matches that pass validation."""
    for kind, (pattern, is_valid) in PII_PATTERNS.items():
        if kind != "email" or "@" in text:
            yield from (
                Span(kind, *match.span(), True)
                for match in pattern.finditer(text)
                if is_valid(match[0])
            )


@dataclass(frozen=True)
class PiiTagger:
    """A CRF tagger with BIO labels: 0 is outside, 2n + 1 begins a span of ``kinds[n]`` and 2n + 2 continues it."""

    crf: Crf
    kinds: tuple[str, ...]

    def tag(self, texts: list[str]) -> list[list[Span]]:
        """Return each text's spans, using Viterbi decoding on each line."""
        spans = [[] for _ in texts]
        for tokens in tokenize_lines(texts, _token_attributes, fine=True):
            labels = self.crf.viterbi(
                np.concatenate([*map(self.crf.scores, _extract_features(tokens))]),
                tokens.lengths,
            )
            span_indices = np.flatnonzero(labels)
            is_begin = labels[span_indices] % 2 == 1
            for first, last in zip(
                span_indices[is_begin], span_indices[np.roll(is_begin, -1)]
            ):
                kind = self.kinds[labels[first] // 2]
                spans[tokens.row[first]].append(
                    Span(kind, int(tokens.start[first]), int(tokens.end[last]), False)
                )
        return spans

    def scan(self, texts: pa.StringArray) -> list[list[Span]]:
        """Return each text's regex matches merged with its CRF spans."""
        strings = texts.to_pylist()
        candidate_mask = pc.match_substring_regex(texts, "[0-9@]").to_pylist()
        return [
            merge_spans(
                match_patterns(text) if is_candidate else (), crf_spans, self.kinds
            )
            for text, is_candidate, crf_spans in zip(
                strings, candidate_mask, self.tag(strings)
            )
        ]

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the tagger to a new directory, so that scanning needs no access to the training data."""
        save_arrays(spark, path, kinds=np.array(self.kinds), **vars(self.crf))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        arrays = load_arrays(spark, path)
        kinds = tuple(arrays.pop("kinds").tolist())
        return cls(Crf(**arrays), kinds)


def find_pii(
    docs: DataFrame,
    tagger: PiiTagger,
    text_col: str = "text",
    output_col: str = "spans",
) -> DataFrame:
    """Add a column with the PII spans of each full text, ordered by start and kind.

    Null and empty texts have no spans, and each line is decoded as one sequence regardless of length. All rows,
    including duplicates, are preserved, but an existing ``output_col`` is overwritten. Empty input returns no rows.
    """
    broadcast_tagger = docs.sparkSession.sparkContext.broadcast(tagger)

    def scan_batch(texts: pa.StringArray) -> pa.ListArray:
        return pa.array(broadcast_tagger.value.scan(texts), ARROW_SPANS_TYPE)

    return docs.withColumn(
        output_col, map_texts(docs.sparkSession, text_col, scan_batch, SPANS_SCHEMA)
    )


def redact_pii(
    docs: DataFrame, tagger: PiiTagger, text_col: str = "text", mask: str = "[PII]"
) -> DataFrame:
    """Replace the spans detected by ``find_pii`` with ``mask``. Null texts and other columns are unchanged."""
    broadcast_tagger = docs.sparkSession.sparkContext.broadcast(tagger)

    def redact_batch(texts: pa.StringArray) -> pa.StringArray:
        offsets = [
            [(span.start, span.end) for span in spans]
            for spans in broadcast_tagger.value.scan(texts)
        ]
        return pa.array(
            [redact(*pair, mask) for pair in zip(texts.to_pylist(), offsets)],
            pa.string(),
        )

    redacted = map_texts(docs.sparkSession, text_col, redact_batch, "string")
    return docs.withColumn(text_col, F.when(F.col(text_col).isNotNull(), redacted))


def fit_tagger(
    examples: DataFrame, max_rows: int = 5_000, max_length: int = 2_000
) -> PiiTagger:
    """Train a tagger on ``text`` and ``spans`` columns, where each span has ``kind``, ``start`` and ``end``.

    Collects a hash-based sample of up to ``max_rows`` texts of at most ``max_length`` characters, skipping rows
    with nulls. The examples may introduce custom kinds. With no examples, the CRF tags nothing.
    """
    valid_df = (
        examples.select("text", "spans").dropna().filter(F.length("text") <= max_length)
    )
    sample = valid_df.orderBy(F.xxhash64("text", "spans")).limit(max_rows).collect()
    kinds = (
        *PII_PATTERNS,
        *sorted(
            {span["kind"] for row in sample for span in row.spans} - set(PII_PATTERNS)
        ),
    )

    batches = []
    for tokens in tokenize_lines(
        [row.text for row in sample] or [""], _token_attributes, fine=True
    ):
        labels = np.zeros(len(tokens.row), int)
        for row, first, count in zip(
            *np.unique(tokens.row, return_index=True, return_counts=True)
        ):
            for span in sample[row].spans:
                start, stop = first + tokens.start[first : first + count].searchsorted(
                    [span["start"], span["end"]]
                )
                labels[start:stop] = (
                    2 * kinds.index(span["kind"]) + 1 + (np.arange(start, stop) > start)
                )
        batches.append(
            (np.hstack([*_extract_features(tokens)]), labels, tokens.lengths)
        )
    crf = train_crf(*map(np.hstack, zip(*batches)), 2 * len(kinds) + 1, penalty=0.1)

    # Enforce the BIO constraint: an inside label must follow a begin or inside label of the same kind.
    prev_label, next_label = np.indices(crf.transitions.shape)
    crf.transitions[
        (next_label > 0)
        & (next_label % 2 == 0)
        & ((prev_label + 1) // 2 != next_label // 2)
    ] = -np.inf
    return PiiTagger(crf, kinds)


def _token_shapes(tokens: Tokens) -> np.ndarray:
    """Encode each token's shape (word capitalisation, number length or the symbol itself) and leading whitespace.

    A number is flagged if it is short but too large for an IPv4 octet, could be a year, or passes the Luhn check.
    """
    kind = tokens.kinds.take(tokens.first)
    first_char = tokens.characters.take(tokens.first)
    length = tokens.stop - tokens.first
    is_flagged = length == np.where(first_char > ord("2"), 3, 4)
    for i in np.flatnonzero((kind == DIGIT) & np.isin(length, CARD_DIGIT_COUNTS)):
        is_flagged[i] = passes_luhn(
            "".join(map(chr, tokens.characters[tokens.first[i] : tokens.stop[i]]))
        )
    number_shape = 2 * np.minimum(length, 20) + is_flagged
    shape = np.select(
        [kind == LETTER, kind == DIGIT],
        [first_char != tokens.lowered.take(tokens.first), number_shape],
        first_char,
    )
    return (8 * shape + 2 * kind + tokens.follow_space()).astype(np.uint64)


def _token_attributes(tokens: Tokens) -> np.ndarray:
    return np.column_stack([_token_shapes(tokens), tokens.hashes(head=8)])


def _extract_features(lines: TokenizedLines) -> Iterator[np.ndarray]:
    """Yield batches of shape n-gram and word features for each token and its neighbours on the same line."""
    num_tokens = len(lines.row)
    lengths = lines.lengths
    padded_indices = np.arange(num_tokens) + CONTEXT_TOKENS * np.repeat(
        np.arange(1, len(lengths) + 1), lengths
    )
    shapes, words = np.zeros(
        (2, num_tokens + CONTEXT_TOKENS * (len(lengths) + 1)), np.uint64
    )
    shapes[padded_indices], words[padded_indices] = lines.values.T
    for batch in np.array_split(padded_indices, num_tokens // BATCH_TOKENS + 1):
        window = slice(
            batch.min(initial=len(shapes)) - CONTEXT_TOKENS,
            batch.max(initial=0) + CONTEXT_TOKENS + 1,
        )
        ngram_hashes = {1: mix64(shapes[window])}
        for length in (2, 3):
            ngram_hashes[length] = mix64(
                ngram_hashes[length - 1][:-1] + shapes[window][length - 1 :]
            )
        shape_features = [
            ngram_hashes[length].take(batch + (offset - window.start))
            for length, offset in SHAPE_NGRAMS
        ]
        yield feature_keys(
            [*shape_features, *(words.take(batch + offset) for offset in WORD_OFFSETS)]
        )
