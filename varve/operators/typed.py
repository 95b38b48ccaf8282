"""Giving loosely typed rows their types: by a declared schema, or by inference from every value."""

from collections.abc import Sequence
from dataclasses import dataclass
from sys import float_info

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from varve.functions.times import to_utc_ntz

FAILED_FIELDS_COL = "failed_fields"

# The kinds that inference tries, in order, each with the shape of its text and the type that must hold it.
TYPE_RULES = {
    "integer": (r"[+-]?\d+", "bigint"),
    "decimal": (r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?", "double"),
    "boolean": (r"(?i:true|false)", "boolean"),
    "timestamp": (r"\d{4}-\d\d-\d\d([T ]\d\d:\d\d\S*)?", "timestamp"),
}
ZONED_TIME_PATTERN = r":\d\d(\.\d*)?[^\d:.]"
MAX_DECIMAL_PRECISION = 38


@dataclass(frozen=True)
class FieldSpec:
    """A column's declared type, whether it may be null, and a pattern that its whole text must match."""

    name: str
    type: str
    required: bool = False
    pattern: str | None = None

    def value(self) -> Column:
        """The column under its declared type, or null where it does not fit."""
        raw = F.col(self.name)
        typed = raw.try_cast(self.type)
        return (
            F.when(raw.cast("string").rlike(rf"\A(?:{self.pattern})\z"), typed)
            if self.pattern
            else typed
        )

    def problem(self) -> Column:
        """Why the column's value is unacceptable, or null if it is fine."""
        missing = f"{self.name} is missing" if self.required else None
        misfit = f"{self.name} is not a valid {self.type}"
        return F.when(F.isnull(self.name), missing).when(self.value().isNull(), misfit)


def validate_and_cast(df: DataFrame, fields: Sequence[FieldSpec]) -> DataFrame:
    """Type every row's declared fields, and list those that fail in the array ``failed_fields``.

    A failed field becomes null, so a bad value never stops a job. Undeclared columns pass through.
    """
    failed = F.array_compact(
        F.array(*[F.when(field.problem().isNotNull(), field.name) for field in fields])
    )
    return df.withColumns(
        {field.name: field.value() for field in fields} | {FAILED_FIELDS_COL: failed}
    )


def split_rejects(
    df: DataFrame, fields: Sequence[FieldSpec]
) -> tuple[DataFrame, DataFrame]:
    """Split rows into the accepted ones, typed, and the rejected ones, unchanged but for ``reasons``."""
    problems = [field.problem() for field in fields]
    is_fine = F.coalesce(*problems).isNull()
    accepted = df.filter(is_fine).withColumns(
        {field.name: field.value() for field in fields}
    )
    return accepted, df.filter(~is_fine).withColumn(
        "reasons", F.array_compact(F.array(*problems))
    )


def profile_text_columns(df: DataFrame) -> DataFrame:
    """Infer each text column's kind from all of its values, and count its rows, nulls and distinct values.

    ``inferred_kind`` is the first of ``KINDS`` that every non-null value fits, and otherwise ``string``.
    The table is scanned once, and each distinct value is tried only once.
    """
    cells = df.select(F.posexplode(F.array("*")).alias("_index", "_text"))
    values = cells.groupBy("_index", "_text").count()
    # A weightless row per column keeps the columns of a table without rows in the report.
    header = df.sparkSession.range(0, len(df.columns), numPartitions=1)
    values = values.union(header.select(F.col("id").cast("int"), F.lit(None), F.lit(0)))

    profile = values.groupBy((F.col("_index") + 1).alias("ordinal")).agg(
        _infer_column_type("_text").alias("inferred_kind"),
        F.sum("count").alias("num_rows"),
        F.sum(F.when(F.isnull("_text"), F.col("count"))).alias("num_nulls"),
        F.count("_text").alias("num_distinct"),
    )
    return profile.select(
        F.element_at(F.lit(df.columns), F.col("ordinal")).alias("column_name"), "*"
    )


def infer_types(texts: DataFrame, allow_rounding: bool = False) -> DataFrame:
    """Give each text column the type of the kind that ``profile_text_columns`` reports, after one scan.

    Decimals keep every digit. With exponents or more than 38 digits they can only be doubles, so a second scan
    refuses them if any would lose a digit, unless ``allow_rounding`` is given. Timestamps have no zone; one that
    was written with a zone becomes the reading of the UTC clock.
    """
    plain = texts.toDF(*[f"_{place}" for place in range(len(texts.columns))])

    def evidence(name: str) -> Column:
        digits = [
            F.max(F.length(F.regexp_extract(name, part, 1)))
            for part in (r"^[+-]?(\d*)", r"\.(\d*)")
        ]
        return F.struct(
            _infer_column_type(name), *digits, F.bool_or(F.col(name).rlike("[eE]"))
        )

    def typed(
        text: Column, kind: str, whole: int, scale: int, has_exponents: bool
    ) -> Column:
        if (
            kind == "decimal"
            and not has_exponents
            and whole + scale <= MAX_DECIMAL_PRECISION
        ):
            return text.cast(f"decimal({whole + scale},{scale})")
        if kind == "timestamp":
            zoned = F.when(
                text.rlike(ZONED_TIME_PATTERN), to_utc_ntz(text.cast("timestamp"))
            )
            return zoned.otherwise(text.cast("timestamp_ntz"))
        return text.cast(TYPE_RULES[kind][1]) if kind in TYPE_RULES else text

    findings = plain.agg(*map(evidence, plain.columns)).first()
    result = plain.select(
        *[typed(F.col(name), *found) for name, found in zip(plain.columns, findings)]
    )
    doubles = [
        place for place, (_, kind) in enumerate(result.dtypes) if kind == "double"
    ]
    if doubles and not allow_rounding:
        exact = plain.agg(
            *[F.bool_and(_round_trips_as_double(plain[place])) for place in doubles]
        ).first()
        if rounded := [
            texts.columns[place]
            for place, is_exact in zip(doubles, exact)
            if not is_exact
        ]:
            raise ValueError(
                f"{rounded} would lose digits as doubles: declare a schema, or allow rounding"
            )
    return result.toDF(*texts.columns)


def _round_trips_as_double(text: Column) -> Column:
    """Whether a number's digits can be read back from the nearest double."""

    def digits(number: Column) -> Column:
        return F.btrim(F.regexp_replace(number, r"[eE].*|[^0-9]", ""), F.lit("0"))

    value = text.cast("double")
    is_short = (F.length(digits(text)) <= float_info.dig) & F.abs(value).between(
        float_info.min, float_info.max
    )
    return is_short | (digits(text) == digits(value.cast("string")))


def _infer_column_type(name: str) -> Column:
    """An aggregate: the first of ``KINDS`` that all non-null values of a text column fit, or ``string``."""
    fitting = []
    for kind, (pattern, data_type) in TYPE_RULES.items():
        fits = FieldSpec(name, data_type, pattern=pattern).value().isNotNull()
        fitting.append(F.when(F.bool_and(F.when(F.isnotnull(name), fits)), kind))
    return F.coalesce(*fitting, F.lit("string"))
