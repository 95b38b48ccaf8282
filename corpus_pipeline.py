"""Pipeline that turns raw documents into packed training sequences.

Each stage is a function of ``(spark, docs, sf_dir)``. All stages except the last preserve the columns of
``docs``. Rows without text pass every filter, and empty input produces empty output.
"""

import argparse
from collections.abc import Sequence
from hashlib import sha256
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from varve.llm.columns import unique_column_name
from varve.llm.jaccard import drop_near_duplicates
from varve.llm.packing import pack_documents
from varve.llm.pieces import read_tokenizer
from varve.llm.queries import (
    BYTE_TOKENIZER_FILE,
    TRAINING_PACKING_CONFIG,
    read_table,
    train_toxicity_model,
)
from varve.llm.secret_scan import redact_secrets
from varve.llm.toxicity import drop_toxic
from varve.scratch import intermediates, stage
from varve.session import build_session
from varve.sources.tables import (
    append_table,
    get_table_property,
    replacing,
    set_table_property,
)

# Checkpoint table properties: the table's own version and the version of the input it was built from.
VERSION = "varve.version"
BUILT_ON = "varve.built_on"


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic by a model trained on the labelled documents in ``sf_dir``."""
    return drop_toxic(docs, train_toxicity_model(spark, sf_dir))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document of each near-duplicate cluster (Jaccard similarity >= 80% on five-word shingles)."""
    return drop_near_duplicates(docs, words=5, percent=80)


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact credentials and adjust ``n_chars`` by the change in text length. No rows are dropped."""
    original_length_col = unique_column_name(docs, "length")
    masked_df = redact_secrets(docs.withColumn(original_length_col, F.length("text")))
    if "n_chars" in docs.columns:
        masked_df = masked_df.withColumn(
            "n_chars",
            F.col("n_chars")
            + F.zeroifnull(F.length("text") - F.col(original_length_col)),
        )
    return masked_df.drop(original_length_col)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and pack the documents. Return one row per sequence segment, with its token ids and their checksum."""
    packed_df = pack_documents(
        docs, read_tokenizer(BYTE_TOKENIZER_FILE), TRAINING_PACKING_CONFIG
    )
    return packed_df.withColumn("ids_crc32", F.crc32("ids"))


STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("secrets", mask_secrets),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each stage's output as input for the next."""
    docs = read_table(spark, sf_dir, "documents")
    with intermediates() as pipeline_scope:
        for _, transform in STAGES:
            with intermediates() as stage_scope:
                previous_docs, docs = docs, stage_scope.keep(
                    stage(transform(spark, docs, sf_dir))
                )
            pipeline_scope.release(previous_docs)
        return pipeline_scope.keep(docs)


def run_with_checkpoints(
    spark: SparkSession, sf_dir: str, database: str
) -> dict[str, DataFrame]:
    """Like ``run``, but checkpoint each stage to the table ``after_<stage>`` and return the outputs by stage name.

    Tables are published atomically, and a stage is skipped if its input version is unchanged. A rerun therefore
    resumes after a crash, and DROP VIEW on a checkpoint recomputes that stage and all downstream stages. A different
    ``sf_dir`` invalidates all checkpoints; changes to files within the same directory are not detected.
    """
    docs = read_table(spark, sf_dir, "documents")
    input_version = sha256(sf_dir.encode()).hexdigest()
    results = {}
    for stage_name, transform in STAGES:
        table = f"{database}.after_{stage_name}"
        if get_table_property(spark, table, BUILT_ON) != input_version:
            with replacing(spark, table) as (staging_table,), intermediates():
                append_table(transform(spark, docs, sf_dir), staging_table)
                set_table_property(spark, staging_table, BUILT_ON, input_version)
                set_table_property(spark, staging_table, VERSION, uuid4().hex)
        docs = spark.table(table)
        input_version = get_table_property(spark, table, VERSION)
        results[stage_name] = docs
    return results


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        description="Turn documents into packed training sequences, or go on doing so."
    )
    parser.add_argument(
        "--data-dir", required=True, help="the folder with documents and labels"
    )
    parser.add_argument(
        "--database", required=True, help="where each stage's result is kept"
    )
    args = parser.parse_args(argv)
    for stage_name, result_df in run_with_checkpoints(
        build_session("varve corpus"), args.data_dir, args.database
    ).items():
        print(f"{stage_name}: {result_df.count()} rows")


if __name__ == "__main__":
    main()
