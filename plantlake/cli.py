"""Command-line interface to run a job or stream on a lake, show a query, or compact a table.

Command options map to the keyword arguments of the underlying function. Specify a mapping as
``module:NAME``. Failed jobs exit with status 1, so commands can be run from any scheduler.
"""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import UTC, datetime
from functools import partial
from pkgutil import resolve_name
from types import NoneType, UnionType
from typing import Any, get_args, get_type_hints

from plantlake import plans, tables
from plantlake.jobs import (
    chains,
    diagrams,
    event_store,
    extract,
    hierarchy,
    maintenance,
    plant_log,
    raw_store,
    weather,
)
from plantlake.lake import Lake
from plantlake.learning import asset_matching, notification_priority, operation_hours
from plantlake.operators.events import EventMapping
from plantlake.operators.merge import UpsertMode
from plantlake.session import build_session
from plantlake.sinks.runs import JobResult
from plantlake.sources.rest import RestSource
from plantlake.streaming import feed, loads, monitors
from plantlake.streaming.runner import Pace
from plantlake.tables import RawTable

JOBS = (
    extract.land_files,
    extract.extract_rest,
    extract.extract_feed,
    extract.extract_alerts,
    extract.recover_alerts,
    extract.extract_documents,
    extract.screen_responses,
    raw_store.copy_table,
    raw_store.write_snapshot,
    raw_store.collect_dead_letters,
    raw_store.advance_marks,
    plant_log.load_events,
    plant_log.load_events_in_stages,
    plant_log.load_events_or_fail,
    plant_log.load_new_events,
    hierarchy.map_assets,
    hierarchy.sync_hierarchy,
    maintenance.load_notifications,
    maintenance.load_workorders,
    maintenance.count_workorders,
    maintenance.delete_stale_children,
    weather.load_alerts,
    weather.load_places,
    weather.link_alerts_by_area,
    weather.publish_features,
    event_store.delete_events,
    event_store.relink_events,
    diagrams.publish_diagrams,
    diagrams.link_diagrams,
    asset_matching.match_references,
    notification_priority.predict_priorities,
    operation_hours.predict_hours,
    chains.run_weather,
    chains.run_maintenance,
)
STREAMS = (
    loads.start_rest_extract,
    loads.start_log_load,
    loads.start_workorder_load,
    feed.start_download_queue,
    feed.start_fetch_matching,
    monitors.start_write_counts,
    monitors.start_status_changes,
    monitors.start_bursts,
    monitors.start_job_health,
)
TABLES = {
    spec.name: spec
    for module in (tables, monitors)
    for spec in vars(module).values()
    if isinstance(spec, tables.TableSpec)
}


def raw_table(text: str) -> RawTable:
    """Parse a ``db/table`` identifier."""
    db, table = text.split("/", 1)
    return RawTable(db, table)


def instant(text: str) -> datetime:
    """Parse an ISO datetime, assuming UTC if it has no offset."""
    timestamp = datetime.fromisoformat(text)
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)


_OPTION_PARSERS = {
    str: str,
    int: int,
    float: float,
    RawTable: raw_table,
    datetime: instant,
    UpsertMode: UpsertMode,
    EventMapping: resolve_name,
    RestSource: resolve_name,
}


def main(arguments: Sequence[str] | None = None) -> int:
    """Run a command and return the exit status."""
    options = vars(_parser().parse_args(arguments))
    command = options.pop("command")
    lake_path = options.pop("lake")
    try:
        command(Lake(build_session(options.pop("master")), lake_path), **options)
    except Exception:
        logging.getLogger(__name__).exception("The command failed.")
        return 1
    return 0


def _run_job(
    job: Callable, lake: Lake, trial: bool, output: str | None, **options: Any
) -> None:
    job_output = job(lake.sandbox() if trial else lake, **options)
    results = [job_output] if isinstance(job_output, JobResult) else job_output
    for result in results:
        print(f"{result.run.job_name}: {result.run.message}")
    if output:
        results[-1].rows.write.parquet(output)


def _run_stream(
    start: Callable,
    lake: Lake,
    interval: str | None,
    max_files: int | None,
    **options: Any,
) -> None:
    start(lake, pace=Pace(interval, max_files), **options).awaitTermination()


def _run_query(query: Callable, lake: Lake, output: str | None, **options: Any) -> None:
    result_df = query(lake.spark, lake.layers[0], **options)
    if output:
        result_df.write.parquet(output)
    else:
        result_df.show(truncate=60)


def _compact(lake: Lake, table: str) -> None:
    print(f"{table}: {lake.table(TABLES[table]).compact()} rows")


def _parser() -> argparse.ArgumentParser:
    common_parser = argparse.ArgumentParser(add_help=False)
    common_parser.add_argument(
        "--lake", required=True, help="the folder that holds the tables"
    )
    common_parser.add_argument(
        "--master", help="the Spark master, unless spark-submit sets it"
    )
    output_parser = argparse.ArgumentParser(add_help=False, parents=[common_parser])
    output_parser.add_argument(
        "--output", help="a new folder for the resulting rows, as Parquet"
    )
    job_parser = argparse.ArgumentParser(add_help=False, parents=[output_parser])
    job_parser.add_argument(
        "--trial", action="store_true", help="run it all but leave the lake unchanged"
    )
    stream_parser = argparse.ArgumentParser(add_help=False, parents=[common_parser])
    stream_parser.add_argument(
        "--interval", help="keep running, with a batch every '2 minutes', say"
    )
    stream_parser.add_argument(
        "--max-files", type=int, help="the most input files in one batch"
    )

    parser = argparse.ArgumentParser("plantlake", description=__doc__)
    groups = parser.add_subparsers(required=True)
    for name, help_text, functions, runner, parent_parser in (
        ("job", "run a batch job", JOBS, _run_job, job_parser),
        ("stream", "run a stream", STREAMS, _run_stream, stream_parser),
        (
            "query",
            "show or export a query",
            plans.get_queries().values(),
            _run_query,
            output_parser,
        ),
    ):
        commands = groups.add_parser(name, help=help_text).add_subparsers(
            required=True, metavar="NAME"
        )
        for function in functions:
            description = inspect.getdoc(function).replace("%", "%%")
            command_parser = commands.add_parser(
                function.__name__.removeprefix("start_"),
                help=description.splitlines()[0],
                description=description,
                parents=[parent_parser],
            )
            command_parser.set_defaults(command=partial(runner, function))
            _add_options(command_parser, function)
    compact_parser = groups.add_parser(
        "compact", help="fold a table's writes into one", parents=[common_parser]
    )
    compact_parser.add_argument("table", choices=sorted(TABLES))
    compact_parser.set_defaults(command=_compact)
    return parser


def _add_options(command: argparse.ArgumentParser, function: Callable) -> None:
    """Add an option for each parameter of a supported type. Omitted options keep their defaults."""
    hints = get_type_hints(function)
    for name, parameter in inspect.signature(function).parameters.items():
        param_type = hints[name]
        if isinstance(param_type, UnionType):
            param_type = next(
                arg for arg in get_args(param_type) if arg is not NoneType
            )
        flag = f"--{name.replace('_', '-')}"
        required = parameter.default is parameter.empty
        if param_type is bool:
            action = argparse.BooleanOptionalAction
            command.add_argument(flag, action=action, default=argparse.SUPPRESS)
        elif param_type in _OPTION_PARSERS and name != "data_dir":
            converter = _OPTION_PARSERS[param_type]
            command.add_argument(
                flag, type=converter, required=required, default=argparse.SUPPRESS
            )
