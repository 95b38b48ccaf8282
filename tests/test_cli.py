import json

import pytest

from tests.support import day, make_hit, create_raw_df, rows
from varve.cli import build_parser, connector, run
from varve.sources.raw import read_raw


def run_cli(spark, *args):
    run(spark, build_parser().parse_args([str(arg) for arg in args]))


def test_chained_jobs_accept_paths_and_tables_as_input(spark, database, tmp_path):
    hits_path = tmp_path / "hits"
    datelists_table = f"{database}.lists"
    bitmaps_table = f"{database}.bitmaps"
    create_raw_df(spark, "web_events", [make_hit(1, 1), make_hit(1, 2)]).write.parquet(
        str(hits_path)
    )
    run_cli(
        spark,
        "load-user-datelists",
        "--hits",
        hits_path,
        "--target",
        datelists_table,
        "--day",
        day(2),
        "--rebuild",
    )
    run_cli(
        spark,
        "load-user-datelists",
        "--hits",
        hits_path,
        "--target",
        datelists_table,
        "--day",
        day(3),
    )
    run_cli(
        spark,
        "load-user-bitmaps",
        "--datelists",
        datelists_table,
        "--target",
        bitmaps_table,
        "--day",
        day(3),
    )
    assert rows(spark.table(bitmaps_table)) == [(1, 0xC0000000, day(3))]


def test_plan_command_prints_or_writes_results(spark, tiny_dir, tmp_path, capsys):
    run_cli(spark, "plan", "latest_hits", "--data-dir", tiny_dir)
    assert "event_time" in capsys.readouterr().out
    run_cli(
        spark,
        "plan",
        "latest_hits",
        "--data-dir",
        tiny_dir,
        "--output",
        tmp_path / "out",
    )
    assert spark.read.parquet(str(tmp_path / "out")).count() == 5


def test_streaming_job_accepts_json_source_and_sink_config(
    spark, database, tiny_dir, tmp_path
):
    messages_df = read_raw(spark, tiny_dir, "web_traffic")
    messages_df.write.parquet(str(tmp_path / "topic"))
    source = json.dumps({"kind": "folder", "path": str(tmp_path / "topic")})
    sink = json.dumps({"kind": "table", "name": f"{database}_new.landed"})
    run_cli(
        spark,
        "land-messages",
        "--source",
        source,
        "--sink",
        sink,
        "--checkpoint",
        tmp_path / "progress",
    )
    assert spark.table(f"{database}_new.landed").count() == messages_df.count()


def test_help_includes_plan_descriptions(capsys):
    with pytest.raises(SystemExit, match="0"):
        build_parser().parse_args(["plan", "--help"])
    assert "latest_hits\n      The five newest hits" in capsys.readouterr().out


def test_connector_config_reads_secrets_from_environment_variables(monkeypatch):
    monkeypatch.setenv("TOPIC_SECRET", 'made-up "secret"')
    topic = connector(
        '{"kind": "kafka", "servers": "s", "topic": "t", "password": "${TOPIC_SECRET}"}'
    )
    assert topic.password == 'made-up "secret"'


@pytest.mark.parametrize(
    "arguments",
    [
        [],
        ["plan", "no_such_plan", "--data-dir", "x"],
        ["restate-day", "--table", "t", "--day", "yesterday"],
        [
            "land-messages",
            "--source",
            '{"kind": "pigeon"}',
            "--sink",
            "{}",
            "--checkpoint",
            "x",
        ],
    ],
)
def test_invalid_arguments_exit_with_usage_error(arguments):
    with pytest.raises(SystemExit, match="2"):
        build_parser().parse_args(arguments)
