"""Jobs that ingest CSV files from upstream systems, with any line endings and an explicit or inferred schema."""

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from varve.operators.typed import infer_types
from varve.scratch import intermediates
from varve.sources.csv import read_csv
from varve.sources.csv_records import OK, scan_records
from varve.sources.tables import append_table, replace_table, replacing


@intermediates()
def load_deliveries(spark: SparkSession, folder: str, schema: str, target: str) -> None:
    """Replace a table with the rows of all CSV files under a directory, using a DDL schema.

    The ``sender`` column holds the name of each source file's parent directory.
    """
    df = read_csv(spark, folder, schema, file_column="sender", recursiveFileLookup=True)
    encoded_sender = F.replace(
        F.split_part("sender", F.lit("/"), F.lit(-2)), F.lit("+"), F.lit("%2B")
    )
    replace_table(df.withColumn("sender", F.url_decode(encoded_sender)), target)


@intermediates()
def load_inferred_csv(
    spark: SparkSession, folder: str, target: str, allow_rounding: bool = False
) -> None:
    """Replace a table with the rows of CSV files, inferring the schema from all rows."""
    replace_table(infer_types(read_csv(spark, folder), allow_rounding), target)


@intermediates()
def load_csv_dump(
    spark: SparkSession,
    file: str,
    schema: str,
    target: str,
    split_bytes: int | None = None,
) -> None:
    """Replace a table with the valid records of one large CSV file, read in parallel.

    Each row has a 1-based ``record_no`` that excludes the header. Malformed records go to ``<target>_quarantine``
    with their record number, ``status`` and raw ``text``.
    """
    records = scan_records(spark, file, schema, split_bytes)
    is_valid = F.col("status") == OK
    with replacing(spark, f"{target}_quarantine", target) as (
        staging_quarantine,
        staging_target,
    ):
        append_table(
            records.filter(~is_valid).select("record_no", "status", "text"),
            staging_quarantine,
        )
        append_table(
            records.filter(is_valid).select("record_no", "values.*"), staging_target
        )
