"""Column expressions that build and parse property bags: JSON objects and string maps."""

from collections.abc import Sequence
from uuid import uuid4

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructField, StructType

STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "corrupt",
}

# The first pattern detects a numeric field. The second matches through the next number outside a string literal.
NUMERIC_FIELD_PATTERN = r'"\s*+:\s*+-?\d'
NEXT_NUMBER_PATTERN = r'\G((?:[^"\d-]++|"(?:[^"\\]++|\\.)*+")*+)([\d.eE+-]++)'


def to_json_object(*cols: Column | str) -> Column:
    """Serialise columns as a JSON object keyed by column name, preserving numeric types and null fields."""
    return F.to_json(F.struct(*cols), {"ignoreNullFields": "false"})


def to_string_map(*col_names: str) -> Column:
    """Build a map from each column's name to its value cast to string."""
    return F.map_from_arrays(
        F.lit(list(col_names)),
        F.array(*[F.col(name).cast("string") for name in col_names]),
    )


def parse_json_object(text: Column, fields: Sequence[str]) -> Column:
    """Parse the given fields of a JSON object into a struct of strings. Missing fields are null.

    The struct is null unless the text is exactly one complete object. ``from_json`` alone stops at the end
    of the first object and ignores trailing content, so the text is wrapped in an array and followed by a
    sentinel object. The sentinel has a random key that producers cannot guess, and is parsed as the second
    element only if there is no trailing content.

    Spark reformats numbers, so text that has numeric fields is parsed a second time with the numbers quoted.
    """
    sentinel = f"_{uuid4().hex}"
    array_type = ArrayType(
        StructType([StructField(name, StringType()) for name in (*fields, sentinel)])
    )
    schema = StructType().add(sentinel, array_type).add("corrupt", StringType())

    def parse(variant: Column) -> Column:
        envelope = F.concat(
            F.lit(f'{{"{sentinel}":['), variant, F.lit(f',{{"{sentinel}":""}}]}}')
        )
        return F.from_json(envelope, schema, STRICT_JSON_OPTIONS)

    def extract_fields(parsed: Column) -> Column:
        plain = parsed[0][sentinel]
        quoted = F.element_at(parsed, -1)[sentinel]
        is_valid = (
            parsed[0]["corrupt"].isNull()
            & (F.size(plain) == 2)
            & F.get(plain, 1)[sentinel].isNotNull()
        )
        is_nested = {
            name: plain[0][name].substr(1, 1).isin("{", "[") for name in fields
        }
        values = [
            F.when(is_nested[name], plain[0][name])
            .otherwise(quoted[0][name])
            .alias(name)
            for name in fields
        ]
        return F.when(is_valid & F.get(plain, 0).isNotNull(), F.struct(*values))

    plain_and_quoted = F.array(
        text, F.regexp_replace(text, NEXT_NUMBER_PATTERN, '$1"$2"')
    )
    variants = F.when(text.rlike(NUMERIC_FIELD_PATTERN), plain_and_quoted).otherwise(
        F.array(text)
    )
    # Bind the parsed results to a lambda argument so they are evaluated once, however often they are referenced.
    return F.transform(F.array(F.transform(variants, parse)), extract_fields)[0]
