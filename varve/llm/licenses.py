"""License notice detection using MinHash LSH retrieval and exact containment checks.

A notice is a small fraction of its document, so documents are scanned with overlapping windows not much
longer than the notice. Templates are grouped by length, and each group has its own window size. This gives a
lower bound on the Jaccard similarity between a template and any window containing enough of it, which
determines the number of LSH bands. Each candidate is verified against the template's shingles within a span
only slightly longer than the template, so a match does not extend into adjacent notices.
"""

from bisect import bisect
from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field
from heapq import heapify, heappop, heappush
from math import ceil, log

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from varve.llm.hashing import hash_ngrams, mix64
from varve.llm.license_notices import NOTICES
from varve.llm.runtime import map_texts, ranges
from varve.llm.tokens import tokenize

MATCHES_TYPE = (
    "array<struct<license: string, start: int, end: int, containment: double>>"
)
MATCHES_ARROW_TYPE = pa.list_(
    pa.struct(
        [
            ("license", pa.string()),
            ("start", pa.int32()),
            ("end", pa.int32()),
            ("containment", pa.float64()),
        ]
    )
)

# Shingles are word trigrams. A two-word heading is treated as a single bigram shingle.
SHINGLE_WORDS = 3
HEADING_WORDS = 2
ROWS_PER_BAND = 2

# Maximum length of a notice relative to its template, to allow for inserted words.
MAX_SPAN_RATIO = 1.25

# The index is broadcast, so its size is capped. These limits fit the full texts of a few hundred licenses.
MAX_TEMPLATES = 2_000
MAX_TEMPLATE_CHARACTERS = 8_000_000
VOCABULARY_BITS = 24


@dataclass(order=True)
class LicenseMatch:
    """The best match of a template within the shingle range ``searched``, starting at word index ``first``.

    Better matches sort first. ``demerit`` is a penalty score: missing template shingles plus non-template
    shingles in the span, minus matched shingles.
    """

    demerit: int
    words: int
    license: str
    first: int
    containment: float
    template: "Template" = field(compare=False)
    searched: range = field(compare=False)

    @property
    def stop(self) -> int:
        return self.first + self.words

    def barred(self, license: str) -> tuple[int, int]:
        """Return the word range a match of ``license`` must not overlap. Other licenses may share the boundary words."""
        allowed_overlap = license != self.license
        return self.first + allowed_overlap, self.stop - allowed_overlap


class Template:
    """The distinct ``width``-word shingles of one license notice variant."""

    def __init__(self, license: str, shingles: np.ndarray, width: int = SHINGLE_WORDS):
        self.license, self.width = license, width
        self.shingles = np.unique(shingles)
        self.longest_run = int(MAX_SPAN_RATIO * len(shingles))

    def best_match(
        self, shingles: np.ndarray, search_range: range, containment: float
    ) -> LicenseMatch | None:
        """Return the best span in ``search_range`` that meets the ``containment`` threshold, or None."""
        size = len(self.shingles)
        window = shingles[search_range.start : search_range.start + len(search_range)]
        min_overlap = ceil(containment * size - 1e-9)
        positions = np.flatnonzero(_isin_sorted(window, self.shingles))
        if len(positions) < min_overlap:
            return None
        order = np.argsort(window[positions], kind="stable")
        duplicates = np.flatnonzero(np.diff(window[positions[order]]) == 0)
        prev_occurrence = np.full(len(positions), -1)
        prev_occurrence[order[duplicates + 1]] = order[duplicates]

        candidates = []
        for i in range(len(positions) - min_overlap + 1):
            offsets = (
                positions[i : positions.searchsorted(positions[i] + self.longest_run)]
                - positions[i]
            )
            overlap = np.cumsum(prev_occurrence[i : i + len(offsets)] < i)
            if overlap[-1] >= min_overlap:
                penalties = size - 2 * overlap + offsets - np.arange(len(offsets))
                min_end = overlap.searchsorted(min_overlap)
                end = min_end + penalties[min_end:].argmin()
                match_fields = (
                    int(offsets[end]) + self.width,
                    self.license,
                    search_range[positions[i]],
                )
                candidates.append(
                    LicenseMatch(
                        int(penalties[end]),
                        *match_fields,
                        overlap[end] / size,
                        self,
                        search_range,
                    )
                )
        return min(candidates, default=None)


def min_lsh_bands(similarity: float, miss_rate: float) -> int:
    """Return the fewest LSH bands with a false negative rate of at most ``miss_rate`` at this Jaccard ``similarity``."""
    return ceil(log(miss_rate) / log(1 - similarity**ROWS_PER_BAND))


class LengthGroup:
    """LSH band index for templates whose notices span at most ``span`` shingles."""

    def __init__(
        self, span: int, templates: list[Template], containment: float, miss_rate: float
    ):
        self.stride = span // 2
        self.window = span + self.stride
        self.templates = templates
        self.containment = containment
        self.shingles = np.unique(
            np.concatenate([template.shingles for template in templates])
        )
        min_size = min(len(template.shingles) for template in templates)
        self.least_overlap = containment * min_size
        self.bands = min_lsh_bands(
            self.least_overlap / (self.window + min_size - self.least_overlap),
            miss_rate,
        )
        self.seeds = mix64(np.arange(self.bands * ROWS_PER_BAND, dtype=np.uint64))

        keys = np.concatenate(
            [self.band_keys(template.shingles) for template in templates]
        )
        order = np.argsort(keys)
        self.keys, self.owners = keys[order], order // self.bands

    def band_keys(self, shingles: np.ndarray) -> np.ndarray:
        chunks = np.array_split(shingles, len(shingles) // 1_024 + 1)
        signature = np.min(
            [mix64(chunk[:, None] ^ self.seeds).min(axis=0) for chunk in chunks], axis=0
        )
        return hash_ngrams(signature, ROWS_PER_BAND)[::ROWS_PER_BAND]

    def retrieve(self, window: np.ndarray) -> list[Template]:
        """Return the templates that collide with the window in at least one band."""
        keys = self.band_keys(window)
        start = self.keys.searchsorted(keys)
        stop = self.keys.searchsorted(keys, "right")
        return [
            self.templates[idx]
            for idx in np.unique(self.owners[ranges(start, stop - start)])
        ]

    def matches(
        self, shingles: np.ndarray, candidate_positions: np.ndarray
    ) -> Iterator[LicenseMatch]:
        """Yield the matches in one text, where template shingles can occur only at ``candidate_positions``.

        Windows with too few of this group's shingles cannot match, so their MinHash signatures are not computed.
        """
        if len(candidate_positions) < self.least_overlap - 1e-9:
            return
        candidate_positions = candidate_positions[
            _isin_sorted(shingles[candidate_positions], self.shingles)
        ]
        starts = np.arange(0, len(shingles), self.stride)
        counts = candidate_positions.searchsorted(
            starts + self.window
        ) - candidate_positions.searchsorted(starts)
        for start in starts[counts >= self.least_overlap - 1e-9].tolist():
            for template in self.retrieve(shingles[start : start + self.window]):
                if match := template.best_match(
                    shingles, range(start, start + self.window), self.containment
                ):
                    yield match


class LicenseIndex:
    """Index for finding notices that contain at least a ``containment`` fraction of a template's word trigrams.

    ``notices`` holds (license name, template) pairs. Templates need at least two words; case, punctuation and
    line breaks are ignored. LSH misses a qualifying notice with probability at most ``miss_rate``.
    """

    def __init__(
        self,
        notices: Sequence[tuple[str, str]] = NOTICES,
        containment: float = 0.8,
        miss_rate: float = 1e-6,
    ):
        if (
            len(notices) > MAX_TEMPLATES
            or sum(len(text) for _, text in notices) > MAX_TEMPLATE_CHARACTERS
        ):
            raise ValueError("the templates are too many or too long to broadcast")
        self.vocabulary = np.zeros(2**VOCABULARY_BITS, bool)
        self.containment = containment
        buckets = defaultdict(list)
        for (name, _), (shingles, starts, _) in zip(
            notices, _shingle_texts([text for _, text in notices])
        ):
            if (width := min(len(starts), SHINGLE_WORDS)) < HEADING_WORDS:
                raise ValueError(
                    f"a template of {name} has fewer than {HEADING_WORDS} words"
                )
            hashes = shingles[width]
            self.vocabulary[_hash_slots(hashes)] = True
            buckets[width, 2 ** ceil(np.log2(MAX_SPAN_RATIO * len(hashes)))].append(
                Template(name, hashes, width)
            )
        self.groups = [
            (width, LengthGroup(span, templates, containment, miss_rate))
            for (width, span), templates in buckets.items()
        ]

    def __call__(self, texts: pa.StringArray) -> pa.ListArray:
        return pa.array(
            [self._search(*shingled) for shingled in _shingle_texts(texts.to_pylist())],
            MATCHES_ARROW_TYPE,
        )

    def _search(
        self, shingles: dict[int, np.ndarray], starts: np.ndarray, ends: np.ndarray
    ) -> list[tuple]:
        """Greedily select non-overlapping matches, best first, since related licenses share most of their text.

        Whether a match is accepted or rejected, the rest of its window is searched again on both sides.
        """
        positions = {
            width: np.flatnonzero(self.vocabulary.take(_hash_slots(hashes)))
            for width, hashes in shingles.items()
        }
        heap = [
            match
            for width, group in self.groups
            for match in group.matches(shingles[width], positions[width])
        ]
        heapify(heap)
        accepted: list[LicenseMatch] = []
        while heap:
            match = heappop(heap)
            insert_at = bisect(accepted, match.stop - 2, key=lambda other: other.first)
            neighbors = [
                other.barred(match.license)
                for other in accepted[max(insert_at - 1, 0) : insert_at + 1]
            ]
            if not (
                excluded := [
                    (start, stop)
                    for start, stop in neighbors
                    if start < match.stop and match.first < stop
                ]
            ):
                accepted.insert(insert_at, match)
                excluded = [match.barred(match.license)]
            (start, stop), template, search_range = (
                excluded[0],
                match.template,
                match.searched,
            )
            for subrange in (
                range(search_range.start, start - template.width + 1),
                range(stop, search_range.stop),
            ):
                if next_match := template.best_match(
                    shingles[template.width], subrange, self.containment
                ):
                    heappush(heap, next_match)
        return [
            (m.license, int(starts[m.first]), int(ends[m.stop - 1]), m.containment)
            for m in accepted
        ]


def find_licenses(
    docs: DataFrame,
    index: LicenseIndex | None = None,
    text: str = "text",
    output: str = "notices",
) -> DataFrame:
    """Add a column of each text's notices, ordered by position: ``license``, ``start``, ``end``, ``containment``.

    Offsets are in code points. Ties between templates are broken by license name. Null or empty texts have
    no notices. All rows are preserved, including duplicates; an existing ``output`` column is overwritten.
    There is no limit on text length or number of notices, and empty input returns an empty result.
    """
    broadcast_index = docs.sparkSession.sparkContext.broadcast(index or LicenseIndex())
    return docs.withColumn(
        output,
        map_texts(
            docs.sparkSession,
            text,
            lambda texts: broadcast_index.value(texts),
            MATCHES_TYPE,
        ),
    )


def _shingle_texts(
    texts: list[str],
) -> Iterator[tuple[dict[int, np.ndarray], np.ndarray, np.ndarray]]:
    """Yield each text's ordered shingles, keyed by width, and the start and end offsets of its words."""
    chunks = [
        (tokens.row, tokens.hashes(), tokens.start, tokens.end)
        for tokens in tokenize(texts or [""])
    ]
    rows, word_hashes, starts, ends = map(np.concatenate, zip(*chunks))
    shingles = {
        width: hash_ngrams(word_hashes, width)
        for width in (HEADING_WORDS, SHINGLE_WORDS)
    }
    bounds = rows.searchsorted(np.arange(len(texts) + 1)).tolist()
    for start, stop in zip(bounds, bounds[1:]):
        text_shingles = {
            width: hashes[start:stop][: 1 - width] for width, hashes in shingles.items()
        }
        yield text_shingles, starts[start:stop], ends[start:stop]


def _isin_sorted(shingles: np.ndarray, sorted_values: np.ndarray) -> np.ndarray:
    return (
        sorted_values.take(sorted_values.searchsorted(shingles), mode="clip")
        == shingles
    )


def _hash_slots(shingles: np.ndarray) -> np.ndarray:
    return (shingles >> np.uint64(64 - VOCABULARY_BITS)).view(np.int64)
