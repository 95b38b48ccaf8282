"""Column expressions that map metrics and free text to categorical labels."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Default performance tiers, from best to worst.
TIERS = ("star", "good", "average", "bad")


def classify_tiers(
    score: Column, cutoffs: Sequence[float], labels: Sequence[str] = TIERS
) -> Column:
    """Return the label of the first cutoff the score strictly exceeds. Lower and null scores get the last label."""
    if len(labels) != len(cutoffs) + 1 or list(cutoffs) != sorted(
        cutoffs, reverse=True
    ):
        raise ValueError("cuts must descend and be one fewer than the labels")
    return F.coalesce(
        *[F.when(score > cutoff, label) for cutoff, label in zip(cutoffs, labels)],
        F.lit(labels[-1])
    )


def classify_patterns(text: Column, rules: Sequence[tuple[str, str]]) -> Column:
    """Return the label of the first matching case-sensitive LIKE pattern, or the original text if none matches."""
    return F.coalesce(
        *[F.when(text.like(pattern), label) for pattern, label in rules], text
    )
