import csv
import gzip
import io
import random
from datetime import datetime
from decimal import Decimal
from itertools import product

import pytest
from pyspark.sql import functions as F

from tests.support import create_df, rows, collect_stage_metrics
from varve.jobs.deliveries import load_csv_dump, load_deliveries, load_inferred_csv
from varve.jobs.hits import read_typed_hits
from varve.operators.typed import infer_types, profile_text_columns
from varve.session import session_settings
from varve.sources.csv import profile_csv, read_csv, write_csv
from varve.sources.csv_records import SPLIT_BYTES_KEY, scan_records

# Synthetic edge-case strings that CSV readers and writers often mishandle.
FRAGMENTS = [
    "",
    " ",
    "\t",
    ",",
    '"',
    '""',
    "'",
    "\\",
    "\n",
    "\r",
    "#",
    "null",
    "\\N",
    "\0",
    "\ufeff",
    "é🙂",
]


@pytest.mark.parametrize("declared", [True, False])
def test_csv_round_trip_preserves_arbitrary_strings(spark, tmp_path, declared):
    values = [None, "x" * 20_000, *map("".join, product(FRAGMENTS, repeat=3))]
    source_df = create_df(
        spark,
        "first string, middle string, last string",
        [(value,) * 3 for value in values],
    )
    write_csv(source_df, str(tmp_path / "csv"))
    schema = source_df.schema if declared else None
    assert rows(read_csv(spark, str(tmp_path / "csv"), schema)) == rows(source_df)


def test_csv_round_trip_preserves_typed_values(spark, tmp_path):
    records = [
        (-(2**63), 0.1, True, datetime(2023, 3, 12, 2, 30, 0, 1)),
        (None, None, None, None),
    ]
    source_df = create_df(
        spark, "id bigint, ratio double, flag boolean, time timestamp_ntz", records
    )
    write_csv(source_df, str(tmp_path / "csv"))
    assert rows(read_csv(spark, str(tmp_path / "csv"), source_df.schema)) == records
    inferred_df = read_csv(spark, str(tmp_path / "csv"), inferSchema=True)
    assert rows(inferred_df) == records


@pytest.mark.parametrize("content", ["b,a\n1,2\n", "a,b\n1,oops\n"])
def test_read_with_explicit_schema_fails_on_invalid_header_or_value(
    spark, tmp_path, content
):
    (tmp_path / "bad.csv").write_text(content)
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        read_csv(spark, str(tmp_path / "bad.csv"), "a int, b int").collect()


def test_rejected_rows_include_raw_values_and_reasons(spark, database, tmp_path):
    (tmp_path / "hits.csv").write_text(
        "url,referrer,user_id,device_id,host,event_time\n"
        '"",,1,7,a.example,2023-03-01 10:00:00.5\n'
        "/anonymous,,,7,a.example,2023-03-01 10:00:00\n"
        "/broken,,one,7,,2023-03-01 10:00:00\n"
    )
    (tmp_path / "devices.csv").write_text(
        "device_id,browser_type,os_type,device_type\n7,fox,os,pad\n7,,os,pad\n"
    )
    joined_df = read_typed_hits(
        spark, f"{tmp_path}/hits.csv", f"{tmp_path}/devices.csv", f"{database}.bad"
    )
    assert rows(joined_df, "user_id", "browser_type", "referrer", "url") == [
        (1, "FOX", "unknown", "")
    ]
    assert rows(spark.table(f"{database}.bad_hits"), "user_id", "reasons") == [
        ("one", ["user_id is not a valid bigint", "host is missing"])
    ]
    assert rows(spark.table(f"{database}.bad_devices"), "reasons") == [
        (["browser_type is missing"],)
    ]


def test_single_outlier_determines_inferred_type(spark):
    column_exprs = {
        "integer": "CAST(id - 5 AS string)",
        "decimal": "if(id = 999, '1.5e3', '7')",
        "boolean": "if(id = 0, NULL, 'True')",
        "timestamp": "if(id = 0, '2016-01-01', '2016-01-01T10:00:00.5')",
        "string of an impossible date": "if(id = 999, '2016-02-30', '2016-01-01')",
        "string of padding": "if(id = 999, ' 1', '1')",
        "string of empty text": "if(id = 999, '', '1')",
        "string of nulls": "CAST(NULL AS string)",
    }
    strings_df = spark.range(1000).select(
        *[F.expr(expr).alias(name) for name, expr in column_exprs.items()]
    )
    inferred_types = dict(
        rows(profile_text_columns(strings_df), "column_name", "inferred_kind")
    )
    assert inferred_types == {name: name.split()[0] for name in column_exprs}
    assert rows(profile_text_columns(strings_df.select("integer").limit(0))) == [
        ("integer", 1, "string", 0, 0, 0)
    ]


def test_profile_uses_header_names_and_distinguishes_empty_string_from_null(
    spark, tmp_path
):
    (tmp_path / "maps.csv").write_text('map.id,name\n1,""\n2,\n2,"two\nlines"\n')
    assert rows(profile_csv(spark, str(tmp_path))) == [
        ("map.id", 1, "integer", 3, 0, 2),
        ("name", 2, "string", 3, 1, 2),
    ]


def test_lf_crlf_and_bom_files_produce_identical_rows(spark, database, tmp_path):
    lines = ["n,text", '1,"a\r\nb\r"', "2, c ", '3,""', '4,"\n"', "5,"]
    files = {
        "lf": "\n".join([*lines, ""]),
        "cr lf+": "\r\n".join([*lines, ""]),
        "bom": "\ufeff" + "\r\n".join(lines),
    }
    for sender, content in (files | {"empty": "", "bare": "n,text"}).items():
        (tmp_path / sender).mkdir()
        (tmp_path / sender / "part 1.csv").write_bytes(content.encode())
    load_deliveries(spark, str(tmp_path), "n int, text string", f"{database}.delivered")
    expected_values = ["a\r\nb\r", " c ", "", "\n", None]
    assert rows(spark.table(f"{database}.delivered")) == [
        (n, value, sender)
        for n, value in enumerate(expected_values, 1)
        for sender in sorted(files)
    ]
    assert (
        read_csv(spark, str(tmp_path), recursiveFileLookup=True).distinct().count() == 5
    )
    for sender in files:
        profile = rows(profile_csv(spark, str(tmp_path / sender)))
        assert profile == [("n", 1, "integer", 5, 0, 5), ("text", 2, "string", 5, 1, 4)]


def test_load_without_schema_stores_inferred_types(spark, database, tmp_path):
    (tmp_path / "a.csv").write_text(
        "count,huge,ratio,flag,time,text,void\n"
        "9,9223372036854775808,1e3,TRUE,2023-03-12 02:30:00.000001,7,\n"
        '10,-.5,2,false,2023-03-12T02:30:00+02:00,"",\n'
    )
    load_inferred_csv(spark, str(tmp_path), f"{database}.typed")
    typed_df = spark.table(f"{database}.typed")
    expected_types = [
        "bigint",
        "decimal(20,1)",
        "double",
        "boolean",
        "timestamp_ntz",
        "string",
        "string",
    ]
    assert [dtype for _, dtype in typed_df.dtypes] == expected_types
    assert rows(typed_df) == [
        (9, Decimal(2**63), 1000, True, datetime(2023, 3, 12, 2, 30, 0, 1), "7", None),
        (10, Decimal("-0.5"), 2, False, datetime(2023, 3, 12, 0, 30), "", None),
    ]


@pytest.mark.parametrize(
    "texts",
    [["1" * 30, "0." + "1" * 9], ["1e3", "9007199254740993"], ["1e999"], ["1e-999"]],
)
def test_infer_types_raises_on_precision_loss_unless_rounding_is_allowed(spark, texts):
    numbers_df = create_df(
        spark,
        "fine string, big string",
        [("0.30000000000000004e0", text) for text in texts],
    )
    with pytest.raises(ValueError, match=r"\['big'\]"):
        infer_types(numbers_df)
    assert infer_types(numbers_df, allow_rounding=True).dtypes == [
        ("fine", "double"),
        ("big", "double"),
    ]


def test_line_ending_detection_triggers_no_job_and_supports_compressed_files(
    spark, tmp_path
):
    (tmp_path / "a.csv").write_bytes(b"n,text\n1,a\n")
    (tmp_path / "b%41 [1].csv.gz").write_bytes(gzip.compress(b"n,text\r\n2,b\r\n"))
    spark.sparkContext.addJobTag("styles")
    try:
        result_df = read_csv(spark, str(tmp_path), "n int, text string")
    finally:
        spark.sparkContext.removeJobTag("styles")
    assert rows(result_df) == [(1, "a"), (2, "b")]
    assert not spark.sparkContext._jsc.sc().statusTracker().getJobIdsForTag("styles")


def test_large_file_is_split_across_tasks_without_changing_rows(spark, tmp_path):
    values = [
        None,
        "\n" * 20_000,
        "\uffff",
        *map("".join, product(FRAGMENTS, repeat=3)),
    ]
    source_df = create_df(
        spark,
        "first string, `a.b` string, last string",
        [(value,) * 3 for value in values],
    )
    write_csv(source_df.coalesce(1), str(tmp_path / "csv"))
    with session_settings(spark, {SPLIT_BYTES_KEY: "16k"}):
        split_df = read_csv(spark, str(tmp_path / "csv"))
        with pytest.raises(ValueError, match="bad_value in record"):
            read_csv(
                spark, str(tmp_path / "csv"), "first int, `a.b` string, last string"
            )
    assert (
        len(split_df.inputFiles()) > 5
        and split_df.columns == source_df.columns
        and rows(split_df) == rows(source_df)
    )


@pytest.mark.parametrize(
    ("line_end", "split_bytes"), [("\n", 331), ("\r\n", 500), ("\n", None)]
)
def test_scan_matches_stdlib_parser_regardless_of_split_boundaries(
    spark, tmp_path, line_end, split_bytes
):
    # Synthetic fields: quoted values that look like records, and unquoted values with stray quotes.
    fields = [
        "",
        "é",
        '5"',
        'a""b"',
        '""',
        '"\n"',
        '"x\n1,2\n"",""\n"',
        '""""',
        '"\r\n\n,"',
    ]
    fields.append('"' + "long\n" * 90 + '"')
    rng = random.Random(split_bytes or 0)
    records = [
        ",".join(rng.choices(fields, [9] * 9 + [1], k=rng.choice([2, 2, 2, 1, 3])))
        for _ in range(250)
    ]
    content = line_end.join(["a,b", *records, "last,line"])
    for file_name in ("one.csv", "two.csv"):
        (tmp_path / file_name).write_bytes(b"\xef\xbb\xbf" + content.encode())
    with session_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "17"}
    ):
        scanned_df = scan_records(
            spark, str(tmp_path), "a string, b string", split_bytes
        )
    assert len(scanned_df.inputFiles()) > len(content) // (split_bytes or len(content))
    _, *parsed_records = csv.reader(io.StringIO(content, newline=""))
    assert rows(
        scanned_df.select("record_no", "status", "values.*", "text").fillna("")
    ) == [
        (
            (record_no, "ok", *values, "")
            if len(values) == 2
            else (record_no, "bad_shape", "", "", records[record_no - 1])
        )
        for record_no, values in enumerate(parsed_records, 1)
        for _ in range(2)
    ]


def test_dump_load_numbers_records_and_quarantines_malformed_ones_with_raw_text(
    spark, database, tmp_path
):
    # A synthetic mix of valid and malformed records, ending with an unclosed quote.
    records = [
        '1,"two\nlines"',
        "n/a,x",
        "3",
        '4,""',
        '5,"a"b',
        ",",
        '"",x',
        '8,x,"y"z',
        '9,"open\n10,x',
    ]
    (tmp_path / "dump.csv").write_text("\n".join(["N,status", *records]))
    load_csv_dump(
        spark,
        str(tmp_path / "dump.csv"),
        "n int, status string",
        f"{database}.dump",
        split_bytes=16,
    )
    assert rows(spark.table(f"{database}.dump")) == [
        (1, 1, "two\nlines"),
        (4, 4, ""),
        (6, None, None),
    ]
    errors = {
        2: "bad_value",
        3: "bad_shape",
        5: "bad_shape",
        7: "bad_value",
        8: "bad_shape",
        9: "bad_shape",
    }
    assert rows(spark.table(f"{database}.dump_quarantine")) == [
        (n, errors[n], records[n - 1]) for n in errors
    ]


def test_scan_accepts_empty_file_but_raises_on_wrong_header_or_oversized_record(
    spark, tmp_path, monkeypatch
):
    (tmp_path / "empty.csv").touch()
    assert rows(scan_records(spark, str(tmp_path), "a string")) == []
    (tmp_path / "open.csv").write_text('a\n"' + "line\n" * 50)
    with pytest.raises(ValueError, match="header"):
        scan_records(spark, str(tmp_path), "b string")
    monkeypatch.setattr("varve.sources.csv_records.MAX_RECORD_BYTES", 100)
    with pytest.raises(ValueError, match="record 1 .* unclosed"):
        scan_records(spark, str(tmp_path), "a string")


def test_dump_load_reads_staged_records_once_without_sorting(spark, database, tmp_path):
    # Every 50th record is deliberately malformed, and some split boundaries fall on embedded newlines.
    records = [
        f'{n if n % 50 else "n/a"},' + ('"two\nlines"' if n % 10 == 1 else "x")
        for n in range(1, 5_001)
    ]
    (dump_path := tmp_path / "dump.csv").write_text(
        content := "\n".join(["n,text", *records])
    )
    stages = collect_stage_metrics(
        spark,
        lambda: load_csv_dump(
            spark, str(dump_path), "n int, text string", f"{database}.dump", 2_000
        ),
    )
    assert sum(stage.inputRecords() for stage in stages) < 2 * len(
        content.splitlines()
    ) + 1.1 * len(records)
    assert not any(
        stage.peakExecutionMemory()
        for stage in stages
        if stage.inputRecords() >= len(records)
    )
    assert rows(spark.table(f"{database}.dump"), "record_no", "n") == [
        (n, n) for n in range(1, 5_001) if n % 50
    ]
    assert rows(spark.table(f"{database}.dump_quarantine"), "record_no") == [
        (n,) for n in range(50, 5_001, 50)
    ]


@pytest.mark.parametrize(
    ("records", "sound", "damaged"),
    [
        ([], [], []),
        (["x,y", "1"], [], [(1, "bad_value", "x,y"), (2, "bad_shape", "1")]),
        (
            ["1,a", "1,a", "", ","],
            [(1, 1, "a"), (2, 1, "a"), (4, None, None)],
            [(3, "bad_shape", "")],
        ),
    ],
)
def test_dump_load_handles_header_only_all_malformed_duplicate_and_null_input(
    spark, database, tmp_path, records, sound, damaged
):
    (tmp_path / "dump.csv").write_text("\n".join(["n,text", *records, ""]))
    load_csv_dump(
        spark, str(tmp_path / "dump.csv"), "n int, text string", f"{database}.dump"
    )
    assert rows(spark.table(f"{database}.dump")) == sound
    assert rows(spark.table(f"{database}.dump_quarantine")) == damaged


@pytest.mark.parametrize("header", ["", "a", "a,b,c", 'a,"b"c', '"a\n\n\n\n\n",b'])
def test_scan_raises_on_malformed_header_even_across_splits(spark, tmp_path, header):
    (tmp_path / "bad.csv").write_text(f"{header}\n1,2\n")
    with pytest.raises(ValueError, match="header"):
        scan_records(spark, str(tmp_path), "a int, b int", split_bytes=4)


@pytest.mark.parametrize(
    ("status", "damage"), [("bad_shape", "1\nx,2\n"), ("bad_value", "x,2\n1\n")]
)
def test_parallel_read_reports_first_malformed_record(
    spark, tmp_path, monkeypatch, status, damage
):
    monkeypatch.setattr("varve.sources.csv.MAX_HEADERS", 0)
    (tmp_path / "bad.csv").write_text(f"a,b\n\n1,2\n{damage}")
    with pytest.raises(ValueError, match=f"{status} in record 3 "):
        read_csv(spark, str(tmp_path), "a int, b int")


def test_large_deliveries_read_staged_records_once_and_preserve_duplicates_and_nulls(
    spark, database, tmp_path
):
    lines = ["n,text", *["1,a", "1,a", ",", '2,""'] * 500]
    for sender, line_end in {"lf": "\n", "crlf": "\r\n"}.items():
        (tmp_path / sender).mkdir()
        (tmp_path / sender / "part.csv").write_bytes(line_end.join(lines).encode())
    with session_settings(spark, {SPLIT_BYTES_KEY: "4k"}):
        stages = collect_stage_metrics(
            spark,
            lambda: load_deliveries(
                spark, str(tmp_path), "n int, text string", f"{database}.d"
            ),
        )
    # Expect two passes over the source files and one over the staged records.
    assert sum(stage.inputRecords() for stage in stages) < 3.1 * 2 * len(lines)
    counts_df = spark.table(f"{database}.d").groupBy("n", "text").count()
    assert set(rows(counts_df)) == {
        (1, "a", 2_000),
        (2, "", 1_000),
        (None, None, 1_000),
    }
