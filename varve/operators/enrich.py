"""Enrich DataFrames with columns parsed from JSON strings or computed by UDFs."""

from collections.abc import Callable, Mapping, Sequence
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from varve.functions.objects import parse_json_object
from varve.operators.joins import join_dimension
from varve.scratch import materialize

# Maps the first character of a serialized JSON value to its type. Anything else is a number.
JSON_TYPE_BY_FIRST_CHAR = {
    '"': "string",
    "{": "object",
    "[": "array",
    "t": "boolean",
    "f": "boolean",
    "n": "null",
}


def with_parsed_json(
    df: DataFrame, column: str, fields: Sequence[str], output_col: str
) -> DataFrame:
    """Parse JSON ``fields`` into the struct ``output_col``, which is null unless the input is a complete object.

    The struct is produced by a single-row generator to block predicate pushdown. The JSON is therefore
    parsed only once, rather than again for every filter on one of its fields.
    """
    return df.withColumn(
        output_col, F.explode(F.array(parse_json_object(F.col(column), fields)))
    )


def extract_json_fields(
    df: DataFrame, column: str, field_mapping: Mapping[str, str], default: str = ""
) -> DataFrame:
    """Extract JSON fields into the output columns given by ``field_mapping``.

    Missing and null fields are set to ``default``. ``<column>_ok`` flags whether the input was a complete object.
    """
    parsed = F.col("_parsed")
    field_cols = {
        name: F.coalesce(parsed[field], F.lit(default))
        for field, name in field_mapping.items()
    }
    parsed_df = with_parsed_json(df, column, list(field_mapping), "_parsed")
    return parsed_df.withColumns(
        field_cols | {f"{column}_ok": parsed.isNotNull()}
    ).drop("_parsed")


def explode_json_fields(df: DataFrame, column: str) -> DataFrame:
    """Explode a JSON object into one row per field, with ``property``, ``value_kind`` and ``property_value``."""
    entries = F.explode(F.from_json(column, "map<string,variant>")).alias(
        "property", "_value"
    )
    first_char = F.left(F.coalesce(F.to_json("_value"), F.lit("null")), F.lit(1))
    type_cases = [
        F.when(F.col("_initial") == char, json_type)
        for char, json_type in JSON_TYPE_BY_FIRST_CHAR.items()
    ]
    exploded_df = df.select("*", entries).withColumn("_initial", first_char)
    return exploded_df.select(
        *df.drop(column).columns,
        "property",
        F.coalesce(*type_cases, F.lit("number")).alias("value_kind"),
        F.col("_value").cast("string").alias("property_value"),
    )


def register_scalar_udf(
    spark: SparkSession, name: str, func: Callable[[Any], Any], return_type: str
) -> None:
    """Register a single-argument Python function as the SQL UDF ``name``.

    Nulls are passed as ``None``. Values are sent to Python in Arrow batches, and ``func`` is called once
    per distinct value in each batch.
    """
    spark_type = DataType.fromDDL(return_type)
    arrow_type = to_arrow_type(spark_type)

    def apply_to_batch(values: pa.Array) -> pa.Array:
        encoded = values.dictionary_encode(null_encoding="encode")
        results = pa.array(
            [func(value) for value in encoded.dictionary.to_pylist()], arrow_type
        )
        return results.take(encoded.indices)

    spark.udf.register(name, F.arrow_udf(apply_to_batch, spark_type))


def enrich_with_udf(
    df: DataFrame, column: str, function: str, result: str, once_per_value: bool = False
) -> DataFrame:
    """Apply the registered UDF ``function`` to ``column`` and add its output as the ``result`` column.

    Set ``once_per_value`` for an expensive or non-deterministic UDF, such as one that calls a lookup service.
    It is then evaluated once per distinct value in the DataFrame, and the results are materialized and
    joined back. This mode is batch-only; the default also supports streaming.
    """
    if not once_per_value:
        return df.withColumn(result, F.call_function(function, column))
    keyed_df = df.withColumn("_input", F.struct(column))
    lookup_df = keyed_df.select("_input").distinct()
    lookup_df = materialize(
        lookup_df.withColumn(result, F.call_function(function, F.col("_input")[column]))
    )
    return join_dimension(keyed_df, lookup_df, ["_input"]).select(*df.columns, result)
