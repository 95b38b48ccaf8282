"""Toxic span tagging with a linear-chain CRF, and document scoring based on its marginals.

The CRF is trained on token labels. When only document labels are available, token labels are derived first:
a token in a toxic document is labelled toxic if its word or prefix rarely occurs in clean documents. Each line
of a text is one sequence. A document's score is a logistic function of the marginals of all its tokens.
"""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from varve.llm.columns import unique_column_name
from varve.llm.crf import Crf, feature_keys, minimize_lbfgs, train_crf
from varve.llm.hashing import hash_ngrams
from varve.llm.runtime import map_texts, lengths_to_offsets
from varve.llm.storage import load_arrays, save_arrays
from varve.llm.tokens import TokenizedLines, Tokens, tokenize, tokenize_lines
from varve.scratch import stage

RESULT_SCHEMA = (
    "score double, spans array<struct<start: int, end: int, probability: double>>"
)
ARROW_SPANS_TYPE = pa.list_(
    pa.struct(
        [("start", pa.int32()), ("end", pa.int32()), ("probability", pa.float64())]
    )
)

TOXICITY_THRESHOLD = 0.3
SPAN_THRESHOLD = 0.5
MIN_LOG_ODDS = -30.0

# Lengths of the word prefixes used as features.
PREFIX_LENGTHS = (3, 4, 5, 6, 7)

# Minimum lift (frequency in toxic text over frequency in clean text) and log-likelihood ratio for a cue.
MIN_CUE_LIFT = 30
MIN_CUE_EVIDENCE = 11
MIN_WORD_LIFT = 5


@dataclass(frozen=True)
class TrainingLimits:
    """Size limits for the training sample. They do not apply to scoring.

    Per class, at most ``documents`` full texts totalling at most ``characters`` are collected, sampled by hash from
    texts of at most ``longest_text`` characters. Calibration uses all of them. The CRF is trained on excerpts of
    ``excerpt_tokens`` tokens: every excerpt with a toxic token or a cue, plus about ``plain_excerpts`` others.
    """

    documents: int = 3_000
    characters: int = 3_000_000
    longest_text: int = 300_000
    excerpt_tokens: int = 8
    plain_excerpts: int = 12_000


@dataclass(frozen=True)
class ToxicityModel:
    """A CRF tagger and the calibration weights that map ``_summarize_marginals`` features to log odds."""

    tagger: Crf
    calibration: np.ndarray

    def __call__(self, texts: pa.StringArray) -> pa.StructArray:
        summaries, spans = _summarize_marginals(self.tagger, texts.to_pylist())
        scores = _sigmoid(summaries @ self.calibration) * summaries[:, 0]
        return pa.StructArray.from_arrays(
            [scores, pa.array(spans, ARROW_SPANS_TYPE)], ["score", "spans"]
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model to a new directory so that later corpora can be scored with the same model."""
        save_arrays(spark, path, calibration=self.calibration, **vars(self.tagger))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        arrays = load_arrays(spark, path)
        calibration = arrays.pop("calibration")
        return cls(Crf(**arrays), calibration)


def score_toxicity(
    docs: DataFrame,
    model: ToxicityModel,
    text_col: str = "text",
    output_col: str = "toxicity",
) -> DataFrame:
    """Add a struct column with each text's toxicity ``score``, from 0 to 1, and its toxic ``spans``.

    Each span has code point offsets and its maximum marginal. A text that is null or has no words scores 0.
    Each line is one sequence regardless of length. All rows, including duplicates, are preserved, except that an
    existing ``output_col`` is overwritten. Empty input returns no rows.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)
    return docs.withColumn(
        output_col,
        map_texts(
            docs.sparkSession,
            text_col,
            lambda texts: broadcast_model.value(texts),
            RESULT_SCHEMA,
        ),
    )


def drop_toxic(
    docs: DataFrame,
    model: ToxicityModel,
    text_col: str = "text",
    threshold: float = TOXICITY_THRESHOLD,
) -> DataFrame:
    """Return the rows that score below ``threshold``, unchanged. Rows without text are kept."""
    result_col = unique_column_name(docs, "toxicity")
    return (
        score_toxicity(docs, model, text_col, result_col)
        .filter(F.col(result_col)["score"] < threshold)
        .drop(result_col)
    )


def fit_on_spans(
    examples: DataFrame, limits: TrainingLimits = TrainingLimits()
) -> ToxicityModel:
    """Train on a DataFrame of ``text`` and its toxic ``spans``, each with ``start`` and ``end``.

    A text without spans is treated as clean, and rows with a null are skipped. If the sample has no toxic tokens,
    the model scores every text close to 0.
    """
    labelled = examples.select("text", "spans", (F.size("spans") > 0).alias("toxic"))
    sample = _collect_sample(labelled, limits)
    corpus = _Corpus([row.text for row in sample])
    is_toxic = np.zeros(len(corpus.row), bool)
    for index, example in enumerate(sample):
        token_slice = slice(*corpus.row.searchsorted([index, index + 1]))
        for span in example.spans:
            is_toxic[token_slice] |= (corpus.start[token_slice] >= span["start"]) & (
                corpus.start[token_slice] < span["end"]
            )
    return _fit(
        corpus,
        is_toxic,
        is_toxic,
        np.array([row.toxic for row in sample], bool),
        limits,
    )


def fit_on_documents(
    docs: DataFrame,
    labels: DataFrame,
    limits: TrainingLimits = TrainingLimits(),
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "toxic",
) -> ToxicityModel:
    """Train on documents labelled 1 or 0 by ``label_col`` in ``labels``. IDs are used only to join and sample.

    Rows with a null ID, text or label are skipped, and an ID with conflicting labels is treated as toxic. If
    either class is missing, the model scores every text close to 0.
    """
    doc_labels = (
        labels.select(id_col, F.col(label_col).cast("boolean"))
        .toDF("id", "toxic")
        .dropna()
    )
    doc_labels = doc_labels.groupBy("id").agg(F.max("toxic").alias("toxic"))
    sampled_labels = _sample_per_class(doc_labels, limits.documents)
    labelled = (
        docs.select(id_col, text_col)
        .toDF("id", "text")
        .join(F.broadcast(sampled_labels), "id")
    )
    sample = _collect_sample(stage(labelled.select("text", "toxic").distinct()), limits)

    corpus = _Corpus([row.text for row in sample])
    is_toxic_doc = np.array([row.toxic for row in sample], bool)
    return _fit(
        corpus, *_label_tokens(corpus, is_toxic_doc[corpus.row]), is_toxic_doc, limits
    )


def _collect_sample(labelled: DataFrame, limits: TrainingLimits) -> list:
    """Collect a deduplicated sample of full texts from each class to the driver."""
    eligible = (
        labelled.dropna().filter(F.length("text") <= limits.longest_text).distinct()
    )
    sampled = _sample_per_class(eligible, limits.documents)
    cumulative_chars = F.sum(F.length("text")).over(
        Window.partitionBy("toxic").orderBy("draw")
    )
    within_limit = sampled.withColumn("characters", cumulative_chars).filter(
        F.col("characters") <= limits.characters
    )
    return sorted(within_limit.collect(), key=lambda row: row.draw)


def _sample_per_class(df: DataFrame, count: int) -> DataFrame:
    """Return the ``count`` rows per class with the lowest ``draw`` hash. No task emits more rows than that."""
    ordered = df.withColumn("draw", F.xxhash64(*df.columns)).orderBy("draw")
    return (
        ordered.filter("toxic")
        .limit(count)
        .union(ordered.filter("NOT toxic").limit(count))
    )


def _extract_features(tokens: Tokens) -> np.ndarray:
    """Return feature keys for each word and its prefixes (the candidate cues), followed by its suffix."""
    return feature_keys(
        [tokens.hashes(), *map(tokens.hashes, PREFIX_LENGTHS), tokens.hashes(tail=4)]
    )


class _Corpus:
    """The sampled texts, with the ``row``, ``start`` and ``features`` of every token."""

    def __init__(self, texts: list[str]):
        self.texts = texts
        batches = [
            (
                tokens.row.astype(np.int32),
                tokens.start.astype(np.int32),
                _extract_features(tokens),
            )
            for tokens in tokenize(texts or [""])
        ]
        self.row, self.start, self.features = map(np.hstack, zip(*batches))


def _label_tokens(
    corpus: _Corpus, in_toxic_doc: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return masks of toxic tokens and of tokens with a cue: a word or prefix far more frequent in toxic documents.

    A word that is common in clean documents is not toxic, regardless of its prefix. To avoid counting duplicates,
    a token counts only at the first occurrence of its trigram, and never in a mostly duplicated document.
    """
    is_new = np.zeros(len(in_toxic_doc), bool)
    is_new[np.unique(hash_ngrams(corpus.features[0], 3), return_index=True)[1]] = True
    is_new &= (2 * np.bincount(corpus.row, is_new) > np.bincount(corpus.row))[
        corpus.row
    ]
    toxic_mask = is_new & in_toxic_doc
    clean_mask = is_new & ~in_toxic_doc
    if not toxic_mask.any() or not clean_mask.any():
        return np.zeros_like(is_new), np.zeros_like(is_new)
    prior = toxic_mask.sum() / is_new.sum()

    def is_enriched(keys: np.ndarray, min_lift: float, min_llr: float) -> np.ndarray:
        codes = pa.array(keys).dictionary_encode().indices.to_numpy()
        n_toxic = np.bincount(codes, toxic_mask) + 1e-9
        n_clean = np.bincount(codes, clean_mask) + 1e-12
        toxic_rate = n_toxic / (n_toxic + n_clean) / prior
        clean_rate = n_clean / (n_toxic + n_clean) / (1 - prior)
        llr = n_toxic * np.log(toxic_rate) + n_clean * np.log(clean_rate)
        return ((toxic_rate >= min_lift * clean_rate) & (llr >= min_llr))[codes]

    cues = [
        is_enriched(keys, MIN_CUE_LIFT, MIN_CUE_EVIDENCE)
        for keys in corpus.features[: 1 + len(PREFIX_LENGTHS)]
    ]
    has_cue = np.any(cues, axis=0)
    return (
        in_toxic_doc & has_cue & is_enriched(corpus.features[0], MIN_WORD_LIFT, 0),
        has_cue,
    )


def _fit(
    corpus: _Corpus,
    is_toxic: np.ndarray,
    is_informative: np.ndarray,
    is_toxic_doc: np.ndarray,
    limits: TrainingLimits,
) -> ToxicityModel:
    """Train the tagger on excerpts with informative tokens plus a random sample, then calibrate on full texts."""
    if not is_toxic.any():
        null_tagger = Crf(
            np.zeros(0, np.uint64),
            np.zeros((1, 2)),
            np.array([[0, MIN_LOG_ODDS], [0, MIN_LOG_ODDS]]),
        )
        return ToxicityModel(null_tagger, np.array([MIN_LOG_ODDS, 0, 0, 0]))

    position = np.arange(len(corpus.row)) - corpus.row.searchsorted(corpus.row)
    excerpt_ids = np.cumsum(position % limits.excerpt_tokens == 0) - 1
    lengths = np.bincount(excerpt_ids)
    excerpt_mask = np.random.default_rng(0).random(
        len(lengths)
    ) < limits.plain_excerpts / len(lengths)
    excerpt_mask[excerpt_ids[is_informative]] = True
    token_mask = excerpt_mask[excerpt_ids]
    tagger = train_crf(
        corpus.features[:, token_mask],
        is_toxic[token_mask].astype(int),
        lengths[excerpt_mask],
        classes=2,
        penalty=0.3,
    )

    summaries = _summarize_marginals(tagger, corpus.texts)[0]

    def loss(weights: np.ndarray) -> tuple[float, np.ndarray]:
        logits = summaries @ weights
        slopes = np.append(0, weights[1:])
        value = (
            np.logaddexp(0, logits).sum()
            - logits[is_toxic_doc].sum()
            + slopes @ slopes / 2
        )
        return value, summaries.T @ (_sigmoid(logits) - is_toxic_doc) + slopes

    return ToxicityModel(tagger, minimize_lbfgs(loss, np.zeros(summaries.shape[1])))


def _summarize_marginals(
    tagger: Crf, texts: Sequence[str]
) -> tuple[np.ndarray, list[list[tuple]]]:
    """Return each text's features (has words, maximum marginal, toxic word count and rate) and its toxic spans.

    Marginals are squared before summing so that the many small values in a long text contribute almost nothing.
    """
    word_counts, max_marginals, sum_squares = np.zeros((3, len(texts)))
    spans = [[] for _ in texts]
    for tokens in tokenize_lines(
        texts, lambda batch: tagger.scores(_extract_features(batch))
    ):
        marginals = tagger.marginals(tokens.values, tokens.lengths)[1]
        word_counts += np.bincount(tokens.row, minlength=len(texts))
        sum_squares += np.bincount(tokens.row, marginals**2, len(texts))
        np.maximum.at(max_marginals, tokens.row, marginals)
        for row, *span in _extract_toxic_spans(tokens, marginals):
            spans[row].append(tuple(span))
    rate = 100 * sum_squares / np.maximum(word_counts, 100)
    return (
        np.column_stack(
            [word_counts > 0, max_marginals, np.log1p(sum_squares), np.log1p(rate)]
        ),
        spans,
    )


def _extract_toxic_spans(
    tokens: TokenizedLines, marginals: np.ndarray
) -> Iterable[tuple]:
    toxic_indices = np.flatnonzero(marginals >= SPAN_THRESHOLD)
    line_ids = lengths_to_offsets(tokens.lengths).searchsorted(toxic_indices, "right")
    is_span_start = (np.diff(toxic_indices, prepend=-2) > 1) | (
        np.diff(line_ids, prepend=0) != 0
    )
    first = toxic_indices[is_span_start]
    last = toxic_indices[np.roll(is_span_start, -1)]
    max_marginals = np.maximum.reduceat(
        marginals[toxic_indices], np.flatnonzero(is_span_start)
    )
    return zip(
        tokens.row[first].tolist(),
        tokens.start[first].tolist(),
        tokens.end[last].tolist(),
        max_marginals.tolist(),
    )


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -log_odds))
