"""Temporary column names that do not collide with the caller's columns."""

from pyspark.sql import DataFrame


def unique_column_name(df: DataFrame, base_name: str) -> str:
    """Prefix ``base_name`` with underscores until it matches none of the lower-cased column names of ``df``."""
    existing_names = {name.lower() for name in df.columns}
    name = f"_{base_name}"
    while name in existing_names:
        name = f"_{name}"
    return name
