"""Synthetic text and DataFrame helpers for testing the corpus operators."""

import random
import string

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tests.support import create_df

DOCS_SCHEMA = "doc_id bigint, text string"

# Names that the operators use for output and temporary columns.
CONFLICTING_COLUMNS = [
    *[
        "spans",
        "toxicity",
        "_toxicity",
        "notices",
        "ids",
        "decoded",
        "id",
        "row",
        "_row",
        "_stays",
        "size",
    ],
    *[
        "count",
        "label",
        "lane",
        "start",
        "length",
        "_length",
        "offset",
        "shard",
        "load",
        "serial",
        "tile",
    ],
]


def words(rng: random.Random, count: int) -> list[str]:
    return [
        "".join(rng.choices(string.ascii_lowercase, k=rng.randint(3, 8)))
        for _ in range(count)
    ]


def documents(spark, texts) -> DataFrame:
    """Create a documents DataFrame with sequential ``doc_id`` values starting at 0."""
    return create_df(spark, DOCS_SCHEMA, enumerate(texts))


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: F.lit("the caller's") for name in CONFLICTING_COLUMNS})


def column(df: DataFrame, name: str) -> list:
    """Collect a column's values, ordered by ``doc_id``."""
    return df.select("doc_id", name).toArrow().sort_by("doc_id")[1].to_pylist()
