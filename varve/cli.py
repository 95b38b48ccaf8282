"""Command-line interface with one subcommand per job, plus ``plan`` for the predefined queries.

Each job's options are generated from its function signature, so the two stay in sync.
"""

import argparse
import inspect
import json
import logging
import os
from collections.abc import Callable, Sequence
from datetime import date, timedelta
from types import NoneType
from typing import Any, get_args

from pyspark.sql import DataFrame, SparkSession

from varve.jobs import (
    activity,
    audit,
    deliveries,
    dimensions,
    graph,
    hits,
    matches,
    monthly,
    returns,
    streams,
)
from varve.plans import get_all_plans
from varve.scratch import intermediates
from varve.session import build_session
from varve.sources.csv import profile_csv
from varve.sources.tables import list_editions
from varve.streaming.connectors import Folder, KafkaTopic, Table
from varve.streaming.database import Database
from varve.streaming.runner import Sink, Source

JOBS = (
    list_editions,
    profile_csv,
    deliveries.load_deliveries,
    deliveries.load_inferred_csv,
    deliveries.load_csv_dump,
    dimensions.backfill_players,
    dimensions.load_players,
    dimensions.rebuild_player_classes,
    dimensions.load_player_history,
    dimensions.backfill_actors,
    dimensions.load_actors,
    dimensions.backfill_actor_history,
    dimensions.load_actor_history,
    dimensions.load_career_spans,
    dimensions.store_typed_seasons,
    activity.load_user_datelists,
    activity.load_browser_datelists,
    activity.load_host_datelists,
    activity.load_user_bitmaps,
    activity.load_growth_states,
    activity.backfill_growth_states,
    activity.repair_growth_states,
    activity.rebuild_growth_report,
    activity.catch_up_user_tables,
    monthly.load_user_hit_arrays,
    monthly.total_first_days,
    monthly.load_user_metric,
    monthly.load_host_activity,
    hits.load_hits_from_csv,
    hits.read_typed_hits,
    hits.compare_hit_layouts,
    hits.export_hits,
    hits.store_hits_by_day,
    hits.restate_day,
    hits.rebuild_device_dashboard,
    hits.stage_user_devices,
    hits.store_visitor_sketches,
    audit.publish_audited_hits,
    graph.rebuild_team_vertices,
    graph.rebuild_vertices,
    graph.load_game_edges,
    graph.rebuild_graph,
    graph.rebuild_pair_edges,
    graph.merge_pair_edges,
    graph.settle_pair_edges,
    matches.load_bucketed_matches,
    matches.results_of_day,
    matches.analyse_matches,
    matches.rebuild_match_dashboard,
    matches.backfill_match_days,
    matches.load_match_day,
    matches.store_results_by_day,
    matches.compare_result_layouts,
    returns.train_return_model,
    returns.score_returns,
    streams.land_messages,
    streams.forward_hits,
    streams.deduplicate_hits,
    streams.process_hits,
    streams.publish_ranges,
    streams.locate_hits,
    streams.republish_hits,
    streams.count_windows,
    streams.track_sessions,
    streams.track_host_activity,
)

CONNECTORS = {
    "folder": Folder,
    "table": Table,
    "kafka": KafkaTopic,
    "database": Database,
}


def connector(text: str) -> Source | Sink:
    """Build a source or sink from JSON such as ``{"kind": "table", "name": "web.sessions"}``.

    ``${NAME}`` in a value is expanded from the environment, which keeps passwords off the command line.
    """

    def expand_env_vars(obj: dict[str, Any]) -> dict[str, Any]:
        return obj | {
            name: os.path.expandvars(v) for name, v in obj.items() if isinstance(v, str)
        }

    config = dict(json.loads(text, object_hook=expand_env_vars))
    kind = config.pop("kind", None)
    if kind not in CONNECTORS:
        raise argparse.ArgumentTypeError(
            f'"kind" must be one of {", ".join(CONNECTORS)}'
        )
    return CONNECTORS[kind](**config)


def seconds(text: str) -> timedelta:
    """Parse a duration given in seconds."""
    return timedelta(seconds=float(text))


# argparse settings for each parameter type.
OPTION_TYPES: dict[type, dict[str, Any]] = {
    str: {},
    int: {"type": int, "metavar": "N"},
    bool: {"action": "store_true"},
    date: {"type": date.fromisoformat, "metavar": "YYYY-MM-DD"},
    timedelta: {"type": seconds, "metavar": "SECONDS"},
    DataFrame: {"metavar": "TABLE_OR_PATH"},
    Source: {"type": connector, "metavar": "JSON"},
    Sink: {"type": connector, "metavar": "JSON"},
}

# Help text for options that have the same meaning in every job.
OPTION_HELP = {
    "target": "the table to write",
    "rebuild": "compute from all of history instead of the stored state, to start or repair the table",
    "allow_gaps": "load a day although earlier ones are missing; those read as days without traffic",
    "buckets": "the number of hash buckets of a new table",
    "checkpoint": "the durable folder for the stream's progress and state",
    "every": "keep running at this interval instead of ending once caught up",
    "max_lead": "count a hit at its receipt if it is dated further ahead than this, or by default than the wait",
    "allow_rounding": "store numbers as doubles even if they lose digits",
    "split_bytes": "the most bytes of the file that one task reads",
}


def plan(spark: SparkSession, name: str, data_dir: str) -> DataFrame:
    """Run a predefined query over a directory of raw tables."""
    return get_all_plans()[name](spark, data_dir)


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "varve", description="Warehouse modelling and product analytics."
    )
    subparsers = parser.add_subparsers(metavar="COMMAND", required=True)
    for job in (plan, *JOBS):
        subparser = subparsers.add_parser(
            job.__name__.replace("_", "-"),
            help=_get_doc_summary(job),
            description=inspect.getdoc(job),
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        subparser.set_defaults(job=job, output=None)
        if job is plan:
            _add_plan_options(subparser)
        else:
            _add_job_options(subparser, job)
        if inspect.signature(job).return_annotation is DataFrame:
            subparser.add_argument(
                "--output", help="a new Parquet folder for the result; else it is shown"
            )
    return parser


def _get_doc_summary(func: Callable[..., Any]) -> str:
    return inspect.getdoc(func).splitlines()[0]


def _add_plan_options(subparser: argparse.ArgumentParser) -> None:
    plans = get_all_plans()
    subparser.add_argument(
        "name", choices=sorted(plans), metavar="NAME", help="one of the plans below"
    )
    subparser.add_argument(
        "--data-dir",
        required=True,
        help="the folder with a <table>.parquet per raw table",
    )
    subparser.epilog = "plans:\n" + "\n".join(
        f"  {name}\n      {_get_doc_summary(plans[name])}" for name in plans
    )


def _add_job_options(
    subparser: argparse.ArgumentParser, job: Callable[..., Any]
) -> None:
    for name, parameter in inspect.signature(job).parameters.items():
        (param_type,) = set(
            get_args(parameter.annotation) or [parameter.annotation]
        ) - {NoneType}
        if param_type is not SparkSession:
            subparser.add_argument(
                f"--{name.replace('_', '-')}",
                required=parameter.default is parameter.empty,
                default=parameter.default,
                help=OPTION_HELP.get(name),
                **OPTION_TYPES[param_type],
            )


@intermediates()
def run(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run the job selected in ``options``. Inputs containing a slash are Parquet paths; others are table names."""
    kwargs = {}
    for name, parameter in inspect.signature(options.job).parameters.items():
        value = (
            spark if parameter.annotation is SparkSession else getattr(options, name)
        )
        if parameter.annotation is DataFrame:
            value = spark.read.parquet(value) if "/" in value else spark.table(value)
        kwargs[name] = value
    result = options.job(**kwargs)
    if options.output:
        result.write.parquet(options.output)
    elif isinstance(result, DataFrame):
        result.show(truncate=60)


def main(argv: Sequence[str] | None = None) -> None:
    options = build_parser().parse_args(argv)
    logging.basicConfig()
    logging.getLogger("varve").setLevel(logging.INFO)
    # Tables must persist across runs, so use the Hive metastore instead of the in-memory catalog.
    run(
        build_session(
            f"varve {options.job.__name__}", {"spark.sql.catalogImplementation": "hive"}
        ),
        options,
    )
