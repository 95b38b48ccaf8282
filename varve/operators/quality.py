"""Data quality checks for primary key, not-null, domain and foreign key constraints."""

from collections.abc import Mapping, Sequence
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from varve.functions.nulls import all_not_null

MAX_ERROR_EXAMPLES = 5


class ConstraintError(ValueError):
    """Raised to fail the job when rows violate a constraint."""


def find_key_violations(
    df: DataFrame, keys: Sequence[str], required: Sequence[str] = ()
) -> DataFrame:
    """Return the keys that violate a constraint as ``key_value``, ``violation`` and ``num_rows``.

    ``violation`` is the first match among ``null_key``, ``duplicate_key`` and ``null_value`` (a null in
    one of the ``required`` columns).
    """
    non_null_counts = [F.count(name).alias(f"_filled_{name}") for name in required]
    key_counts = df.groupBy(*keys).agg(F.count("*").alias("num_rows"), *non_null_counts)
    violation = F.coalesce(
        *[F.when(F.isnull(key), "null_key") for key in keys],
        F.when(F.col("num_rows") > 1, "duplicate_key"),
        *[F.when(F.col(f"_filled_{name}") == 0, "null_value") for name in required],
    )
    key_value = F.concat_ws(
        "|", *[F.coalesce(F.col(key).cast("string"), F.lit("<null>")) for key in keys]
    )
    return key_counts.filter(violation.isNotNull()).select(
        key_value.alias("key_value"), violation.alias("violation"), "num_rows"
    )


def find_domain_violations(
    df: DataFrame, domains: Mapping[str, Sequence[Any]]
) -> DataFrame:
    """Count the values outside each column's allowed list in a single scan. Null is always allowed.

    Returns ``column_name``, ``bad_value`` and ``num_rows``.
    """
    invalid_values = [
        F.when(~F.col(name).isin(*allowed), F.col(name).cast("string")).alias(name)
        for name, allowed in domains.items()
    ]
    unpivoted = df.select(*invalid_values).unpivot(
        [], list(domains), "column_name", "bad_value"
    )
    violations = unpivoted.filter(all_not_null("bad_value"))
    return violations.groupBy("column_name", "bad_value").agg(
        F.count("*").alias("num_rows")
    )


def find_orphan_keys(facts: DataFrame, dimension: DataFrame, key: str) -> DataFrame:
    """Return non-null foreign keys with no match in the dimension, as ``missing_id`` and ``num_rows``."""
    key_counts = (
        facts.filter(all_not_null(key)).groupBy(key).agg(F.count("*").alias("num_rows"))
    )
    orphans = key_counts.join(dimension.select(key).distinct(), key, "anti")
    return orphans.select(F.col(key).cast("string").alias("missing_id"), "num_rows")


def require_key(df: DataFrame, keys: Sequence[str], subject: str) -> None:
    """Raise ``ConstraintError`` unless ``keys`` are non-null and uniquely identify each row."""
    _raise_on_violations(
        find_key_violations(df, keys), f"({', '.join(keys)}) is not a key of {subject}"
    )


def require_domains(
    df: DataFrame, domains: Mapping[str, Sequence[Any]], subject: str
) -> None:
    """Raise ``ConstraintError`` if a column contains a value outside its allowed list."""
    _raise_on_violations(
        find_domain_violations(df, domains),
        f"values outside the allowed lists in {subject}",
    )


def _raise_on_violations(violations: DataFrame, message: str) -> None:
    if examples := violations.orderBy(F.desc("num_rows")).take(MAX_ERROR_EXAMPLES):
        raise ConstraintError(
            f"{message}, for example {[row.asDict() for row in examples]}"
        )
