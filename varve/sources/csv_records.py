"""Parallel CSV reader that supports line breaks inside quoted fields.

A task cannot tell on its own whether its file split starts inside quotes. The first pass therefore scans each split
under both assumptions and reports the final quote state and record count for each. Chaining those summaries gives
every split its actual starting state and first record number. The second pass joins lines into records and casts
them to the schema. Only the few records that cross a split boundary are shuffled. This is the two-pass approach in
Ge et al., "Speculative distributed CSV data parsing for big data analytics" (SIGMOD 2019).

Records are staged partitioned by status, so queries for fragments or malformed records skip the valid ones.

A quote only opens at the start of a field, so a stray quote within a value does not affect the rest of the file.
"""

from collections.abc import Iterator
from functools import partial, reduce
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from varve.scratch import stage
from varve.session import (
    rebind_to_session,
    clone_session,
    ship_package,
    with_session_settings,
)

OK = "ok"
BAD_SHAPE = "bad_shape"
BAD_VALUE = "bad_value"
_FRAGMENT, _BAD_HEADER = "fragment", "bad_header"

# Allowing more concurrent file writers than there are statuses lets a task skip the sort before writing.
_UNSORTED_WRITE_SETTINGS = {"spark.sql.maxConcurrentOutputFileWriters": "6"}

FILE_PATH_COLUMN = "_metadata.file_path"
SPLIT_BYTES_KEY = "spark.sql.files.maxPartitionBytes"
MIN_SPLIT_BYTES = 64 * 1024

# A longer record indicates an unclosed quote, so the read fails instead of running a task out of memory.
MAX_RECORD_BYTES = 256 * 1024 * 1024

# Matches a line that starts a record and ends inside quotes (RE2 syntax, for Arrow's linear-time matcher).
UNCLOSED_QUOTE_PATTERN = r'\A(?:(?:"(?:[^"]|"")*")?(?:[^,"][^,]*)?,)*"(?:[^"]|"")*\z'

# Matches the next well-formed field and its trailing comma (Java regex syntax).
NEXT_FIELD_PATTERN = r'\G("(?:[^"]++|"")*+"|[^,"][^,]*+|),'

_SPLIT_SUMMARY_SCHEMA = "file string, start bigint, leaves_open array<boolean>, records array<bigint>, is_crlf boolean"
_FRAGMENT_SCHEMA = "file string, record_no bigint, text binary, is_crlf boolean, start bigint, part int"

FileSplit = tuple[str, int]


def scan_records(
    spark: SparkSession,
    path: str,
    schema: StructType | str,
    split_bytes: int | None = None,
    **file_options,
) -> DataFrame:
    """Read and stage every CSV record as ``file``, ``record_no``, ``status``, ``values`` and ``text``.

    Records are numbered from 1 after each file's header, which must match the schema's column names. The status is
    ``bad_shape`` unless the record has exactly one well-formed field per column, ``bad_value`` if a field cannot be
    cast to its type, and ``ok`` otherwise. Valid records have a ``values`` struct; malformed or blank ones keep their
    raw ``text``. Files are divided across all cores in splits of at most ``split_bytes``. The result does not depend
    on the split boundaries.
    """
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    ship_package(spark.sparkContext)
    lines_df = _read_lines(spark, path, split_bytes, file_options)
    split_states = spark.sparkContext.broadcast(
        _resolve_split_states(
            lines_df.mapInArrow(_summarize_splits, _SPLIT_SUMMARY_SCHEMA).collect()
        )
    )
    joined_df = lines_df.mapInArrow(
        partial(_join_lines, entries=split_states), _FRAGMENT_SCHEMA
    )

    is_complete = F.isnull("part")
    fragment = F.when(~is_complete, F.struct("start", "part", "text")).alias("fragment")
    unparsed_df = joined_df.select(
        "file",
        "record_no",
        "is_crlf",
        fragment,
        F.when(is_complete, F.col("text")).alias("text"),
    )
    staged_df = _stage_by_status(spark, _parse_records(unparsed_df, schema))
    split_states.destroy()

    is_fragment = F.col("status") == _FRAGMENT
    merged_df = _stage_by_status(
        spark, _parse_records(_merge_fragments(staged_df.filter(is_fragment)), schema)
    )
    records_df = staged_df.filter(~is_fragment).drop("fragment").unionByName(merged_df)
    if (
        bad_header := records_df.filter(F.col("status") == _BAD_HEADER)
        .select("file")
        .first()
    ):
        raise ValueError(
            f"the header of {bad_header.file} does not name the columns {schema.names}"
        )
    return records_df.filter("record_no > 0").select(
        "file", "record_no", "status", "values", "text"
    )


def _stage_by_status(spark: SparkSession, records_df: DataFrame) -> DataFrame:
    return rebind_to_session(
        spark,
        stage(
            with_session_settings(records_df, _UNSORTED_WRITE_SETTINGS),
            partition_by=["status"],
        ),
    )


def _read_lines(
    spark: SparkSession, path: str, split_bytes: int | None, file_options: dict
) -> DataFrame:
    """Read each line with its file split. Splits are pinned so both passes agree even if the executor count changes."""
    split_settings = {
        SPLIT_BYTES_KEY: str(split_bytes or spark.conf.get(SPLIT_BYTES_KEY)),
        "spark.sql.files.minPartitionNum": str(spark.sparkContext.defaultParallelism),
        "spark.sql.files.openCostInBytes": str(MIN_SPLIT_BYTES),
    }
    lines_df = clone_session(spark, split_settings).read.text(
        path, lineSep="\n", **file_options
    )
    with_split_df = lines_df.select(
        FILE_PATH_COLUMN, "_metadata.file_block_start", F.col("value").cast("binary")
    )
    return with_split_df.toDF("file", "start", "line")


def _group_lines_by_split(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[FileSplit, Iterator[pa.BinaryArray]]]:
    """Group a task's lines by file split, yielding each split with its chunks of consecutive lines."""

    def iter_chunks() -> Iterator[tuple[FileSplit, pa.BinaryArray]]:
        for batch in batches:
            change_masks = [
                pc.not_equal(batch[name][1:], batch[name][:-1])
                for name in ("file", "start")
            ]
            boundaries = (
                pc.indices_nonzero(pc.or_(*change_masks)).to_pylist()
                if len(batch) > 1
                else []
            )
            for first, stop in pairwise(
                [0, *[index + 1 for index in boundaries], len(batch)]
            ):
                yield (
                    batch["file"][first].as_py(),
                    batch["start"][first].as_py(),
                ), batch["line"][first:stop]

    return (
        (split, map(itemgetter(1), group))
        for split, group in groupby(iter_chunks(), itemgetter(0))
    )


def _compute_quote_states(lines: pa.BinaryArray) -> np.ndarray:
    """Return whether a quote is open after each line (columns), starting outside (row 0) or inside (row 1) quotes.

    Each line preserves the state, toggles it, or sets it unconditionally. The state after a line is therefore the
    last unconditionally set value, XORed with the parity of the toggles since then.
    """
    transitions = np.tile([[False], [True]], len(lines))
    has_quote = pc.match_substring(lines, '"')
    quoted_lines = lines.filter(has_quote)
    for transition, texts in zip(
        transitions, (quoted_lines, pc.binary_replace_slice(quoted_lines, 0, 0, '"'))
    ):
        transition[np.asarray(has_quote)] = np.asarray(
            pc.match_substring_regex(texts, UNCLOSED_QUOTE_PATTERN)
        )
    parity = np.logical_xor.accumulate(transitions[0] & ~transitions[1])
    last_set_index = np.maximum.accumulate(
        np.where(transitions[0] == transitions[1], np.arange(len(lines)), -1)
    )
    return (
        np.where(
            last_set_index < 0,
            [[False], [True]],
            (transitions[0] ^ parity)[last_set_index],
        )
        ^ parity
    )


def _summarize_splits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for (file, start), chunks in _group_lines_by_split(batches):
        states = np.array([False, True])
        record_counts = np.zeros(2, np.int64)
        is_crlf = None
        for lines in chunks:
            is_crlf = lines[0].as_py().endswith(b"\r") if is_crlf is None else is_crlf
            is_open = _compute_quote_states(lines)[states.astype(int)]
            states = is_open[:, -1]
            record_counts = record_counts + (~is_open).sum(axis=1)
        summary = {
            "leaves_open": states.tolist(),
            "records": record_counts.tolist(),
            "is_crlf": is_crlf,
        }
        yield pa.RecordBatch.from_pylist([{"file": file, "start": start} | summary])


def _resolve_split_states(
    summaries: list[tuple],
) -> dict[FileSplit, tuple[bool, int, bool]]:
    """Map each split to its starting quote state, its first record number and whether its file's header ends in CRLF.

    This is safe to run on the driver: there is one summary per split, and the driver already holds the planned splits.
    """
    split_states = {}
    for file, start, leaves_open, record_counts, is_crlf in sorted(summaries):
        if start == 0:
            is_open = False
            record_no = 0
            header_is_crlf = is_crlf
        split_states[file, start] = is_open, record_no, header_is_crlf
        is_open, record_no = leaves_open[is_open], record_no + record_counts[is_open]
    return split_states


def _join_lines(
    batches: Iterator[pa.RecordBatch], entries: Broadcast
) -> Iterator[pa.RecordBatch]:
    """Join each chunk of lines into records. Records that span chunks become fragments with a non-null ``part``."""
    for (file, start), chunks in _group_lines_by_split(batches):
        was_open, record_no, is_crlf = entries.value[file, start]
        for chunk_index, lines in enumerate(chunks):
            is_open = _compute_quote_states(lines)[int(was_open)]
            offsets = np.concatenate(
                [[0], np.flatnonzero(~is_open[:-1]) + 1, [len(lines)]]
            )
            texts = pc.binary_join(
                pa.ListArray.from_arrays(offsets, lines), pa.scalar(b"\n", lines.type)
            )
            is_complete = np.ones(count := len(texts), bool)
            is_complete[0] = not was_open
            is_complete[-1] &= not is_open[-1]
            yield pa.record_batch(
                {
                    "file": pa.repeat(file, count),
                    "record_no": record_no + np.arange(count),
                    "text": texts,
                    "is_crlf": pa.repeat(is_crlf, count),
                    "start": pa.repeat(start, count),
                    "part": pa.array(
                        np.full(count, chunk_index, np.int32), mask=is_complete
                    ),
                }
            )
            was_open = is_open[-1]
            record_no = record_no + (~is_open).sum()


def _merge_fragments(fragments_df: DataFrame) -> DataFrame:
    by_record = fragments_df.groupBy("file", "record_no", "is_crlf")
    sizes_df = by_record.agg(F.sum(F.length("fragment.text")).alias("size"))
    if oversized := sizes_df.filter(F.col("size") > MAX_RECORD_BYTES).first():
        raise ValueError(
            f"record {oversized.record_no} of {oversized.file} has {oversized.size} bytes: is a quote unclosed?"
        )
    sorted_texts = F.sort_array(F.collect_list("fragment"))["text"].cast(
        "array<string>"
    )
    return by_record.agg(F.array_join(sorted_texts, "\n").cast("binary").alias("text"))


def _parse_records(records_df: DataFrame, schema: StructType) -> DataFrame:
    """Parse each record's ``text`` into ``status`` and ``values``.

    Record 0 is the header and is valid if it matches the column names. A row with null text is a fragment, which is
    validated after it has been merged.
    """
    text = F.col("text")
    field_columns = [f"field_{index}" for index in range(len(schema))]
    ends_in_cr = F.col("is_crlf") & (F.substring("text", -1, 1) == F.lit(b"\r"))
    trimmed_df = records_df.withColumn(
        "text",
        F.substring("text", 1, F.length(text) - ends_in_cr.cast("int")).cast("string"),
    )

    regex_fields = F.regexp_extract_all(
        F.concat(text, F.lit(",")), F.lit(NEXT_FIELD_PATTERN)
    )
    tokenized_df = trimmed_df.withColumn(
        "fields", F.when(text.contains('"'), regex_fields).otherwise(F.split(text, ","))
    )
    unquoted_df = tokenized_df.withColumns(
        {
            name: _unquote_field(F.get("fields", index))
            for index, name in enumerate(field_columns)
        }
    )
    values = F.struct(
        *[
            F.col(name).try_cast(field.dataType).alias(field.name)
            for name, field in zip(field_columns, schema)
        ]
    )

    cast_failures = [
        F.isnotnull(name) & F.col("values")[field].isNull()
        for name, field in zip(field_columns, schema.names)
    ]
    is_header = F.array(*map(F.lower, field_columns)) == F.lit(
        [name.lower() for name in schema.names]
    )
    is_malformed = (F.size("fields") != len(schema)) | (
        F.array_join("fields", ",") != text
    )
    status = (
        F.when(text.isNull(), _FRAGMENT)
        .when(
            F.col("record_no") == 0,
            F.when(is_header & ~is_malformed, OK).otherwise(_BAD_HEADER),
        )
        .when(is_malformed, BAD_SHAPE)
        .when(reduce(lambda acc, failed: acc | failed, cast_failures), BAD_VALUE)
        .otherwise(OK)
    )
    validated_df = unquoted_df.withColumn("values", values).withColumn("status", status)
    is_valid = F.col("status") == OK
    output_columns = {
        "values": F.when(is_valid, F.col("values")),
        "text": F.when(~is_valid | (text == ""), text),
    }
    return validated_df.withColumns(output_columns).drop("fields", *field_columns)


def _unquote_field(field: Column) -> Column:
    unescaped = F.replace(
        F.substring(field, 2, F.length(field) - 2), F.lit('""'), F.lit('"')
    )
    return F.when(field.startswith('"'), unescaped).when(field != "", field)
