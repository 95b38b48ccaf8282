"""Run user-supplied SQL against tables and DataFrames."""

from collections.abc import Mapping
from typing import Any

from pyspark.sql import DataFrame, SparkSession


def run_table_sql(
    spark: SparkSession,
    statement: str,
    tables: Mapping[str, DataFrame | str],
    parameters: Mapping[str, Any] | None = None,
) -> DataFrame:
    """Run a SQL statement with ``{name}`` placeholders for tables and ``:name`` parameter markers for values.

    Each table is a DataFrame or a catalog table name. Values, including lists, are bound as literals
    and never parsed as SQL. No temporary view is left behind, so concurrent callers cannot collide.
    Literal braces in the statement must be escaped by doubling them.
    """
    dataframes = {
        name: spark.table(table) if isinstance(table, str) else table
        for name, table in tables.items()
    }
    return spark.sql(statement, dict(parameters or {}), **dataframes)
