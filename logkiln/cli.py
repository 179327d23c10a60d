"""Summarise and analyse web access logs and JSON application logs."""

from __future__ import annotations

import argparse
import inspect
import json
import sys
from collections.abc import Sequence
from datetime import datetime, timezone
from typing import Any

import pandas as pd
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame

from logkiln.plans import summarise
from logkiln.plans.lifecycle import import_folder
from logkiln.plans.watch import FolderWatcher
from logkiln.queries import catalog
from logkiln.session import get_session
from logkiln.sources.folder import LogFolder
from logkiln.sources.store import stream_table
from logkiln.streaming.activity import UserActivityStream
from logkiln.streaming.arrivals import (
    NewFiles,
    NotifiedFilesStream,
    NotifiedKeys,
    RecordIngestStream,
)
from logkiln.streaming.failures import ErrorRegistry, FailurePairs
from logkiln.streaming.windows import ErrorAlertsStream, StatusWindows

STREAM_JOBS = {
    job.name: job
    for job in (
        NewFiles,
        NotifiedFilesStream,
        RecordIngestStream,
        NotifiedKeys,
        StatusWindows,
        ErrorAlertsStream,
        UserActivityStream,
        ErrorRegistry,
        FailurePairs,
    )
}

_PATH_ERROR_CLASSES = ("PATH_NOT_FOUND", "PATH_ALREADY_EXISTS")


def _parse_option(text: str) -> tuple[str, Any]:
    """Parse ``name=value``, reading the value as JSON, then as an ISO timestamp, and otherwise as a string."""
    name, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"expected name=value, got {text!r}")
    for convert in (json.loads, datetime.fromisoformat):
        try:
            return name, convert(value)
        except ValueError:
            continue
    return name, value


def _print_outcomes(report: DataFrame) -> None:
    for outcome, count in sorted(report.groupBy("outcome").count().collect()):
        print(f"{outcome}: {count}")


def _summarise(args: argparse.Namespace) -> None:
    """Write one JSON summary for each log file in a folder."""
    if args.compact:
        print(*summarise.compact(get_session(), args.destination), sep="\n")
        return
    folder = LogFolder(get_session(), args.folder)
    if args.changed_only:
        run = summarise.process_changed_files(
            folder.listing(),
            folder,
            args.destination,
            args.clock,
            retry_unreadable=args.retry_unreadable,
        )
    else:
        run = summarise.process_logs(
            folder.spark, folder, args.destination, args.clock, args.strict
        )
    _print_outcomes(run.report.read())


def _run_watch(args: argparse.Namespace) -> None:
    """Watch a folder and summarise each new or modified log file."""
    watcher = FolderWatcher(
        LogFolder(get_session(), args.folder), args.destination, args.retry_unreadable
    )
    if args.compact:
        print(*watcher.compact(), sep="\n")
    elif args.every:
        watcher.run(pd.Timedelta(args.every))
    else:
        watcher.look(datetime.now(timezone.utc))


def _run_import(args: argparse.Namespace) -> None:
    """Import a folder of log files into a new store that all queries can read."""
    import_folder(LogFolder(get_session(), args.folder), args.store, args.byte_offsets)


def _run_list(_: argparse.Namespace) -> None:
    """List all queries with their descriptions."""
    for name, query in catalog().items():
        print(f"{name}: {inspect.getdoc(query)}")


def _run(args: argparse.Namespace) -> None:
    """Run one query or job over a store."""
    query = catalog()[args.query]
    options = dict(args.options)
    if "clock" in inspect.signature(query).parameters:
        options.setdefault("clock", datetime.now(timezone.utc))
    result = query(get_session(), args.store, **options)
    if args.output:
        result.write.save(
            args.output, format=args.format, header=True, ignoreNullFields=False
        )
    else:
        result.show(args.rows, truncate=False)


def _run_stream(args: argparse.Namespace) -> None:
    """Run a streaming job that incrementally updates its tables from a store."""
    job = STREAM_JOBS[args.job](get_session(), args.destination, **dict(args.options))
    source = stream_table(job.spark, args.store, job.source, args.files_per_batch)
    job.start(source, args.every).awaitTermination()


def _run_compact(args: argparse.Namespace) -> None:
    """Compact a streaming job's batches into fewer files and print the folders that can then be deleted."""
    print(
        *STREAM_JOBS[args.job](
            get_session(), args.destination, **dict(args.options)
        ).compact(),
        sep="\n",
    )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="logkiln", description=__doc__)
    subparsers = parser.add_subparsers(required=True)

    def add_command(
        name: str, action, *paths: str, **choices: Sequence[str]
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=action.__doc__, description=action.__doc__
        )
        subparser.set_defaults(action=action)
        for argument, values in choices.items():
            subparser.add_argument(argument, choices=values, metavar=argument)
        for path in paths:
            subparser.add_argument(path)
        return subparser

    add_command("list", _run_list)
    import_command = add_command("import", _run_import, "folder", "store")
    summarise_command = add_command("summarise", _summarise, "folder", "destination")
    watch_command = add_command("watch", _run_watch, "folder", "destination")
    run_command = add_command("run", _run, "store", query=list(catalog()))
    stream_command = add_command(
        "stream", _run_stream, "store", "destination", job=list(STREAM_JOBS)
    )
    compact_command = add_command(
        "compact", _run_compact, "destination", job=list(STREAM_JOBS)
    )

    import_command.add_argument(
        "--no-byte-offsets",
        dest="byte_offsets",
        action="store_false",
        help="save a shuffle",
    )
    watch_command.add_argument(
        "--compact",
        action="store_true",
        help="merge the batches so far instead of looking",
    )
    summarise_command.add_argument(
        "--clock", type=datetime.fromisoformat, default=datetime.now(timezone.utc)
    )
    mode = summarise_command.add_mutually_exclusive_group()
    mode.add_argument(
        "--strict", action="store_true", help="fail the run if any file fails"
    )
    mode.add_argument(
        "--changed-only", action="store_true", help="parse only new and changed files"
    )
    mode.add_argument(
        "--compact",
        action="store_true",
        help="merge the batches of earlier runs instead",
    )
    for subparser in (summarise_command, watch_command):
        subparser.add_argument(
            "--retry-unreadable",
            action="store_true",
            help="try a file again until it can be read",
        )
    run_command.add_argument(
        "--output", help="write all rows to this new folder instead of showing a few"
    )
    run_command.add_argument(
        "--format", choices=("parquet", "json", "csv"), default="parquet"
    )
    run_command.add_argument(
        "--rows", type=int, default=20, help="how many rows to show"
    )
    stream_command.add_argument(
        "--files-per-batch", type=int, help="work off a backlog in batches of this size"
    )
    for subparser in (run_command, stream_command, compact_command):
        subparser.add_argument(
            "options",
            nargs="*",
            type=_parse_option,
            metavar="name=value",
            help="parameters",
        )
    for subparser in (watch_command, stream_command):
        subparser.add_argument(
            "--every", help='keep running at this interval, such as "1 minute"'
        )
    return parser


def main(arguments: Sequence[str] | None = None) -> int:
    args = _build_parser().parse_args(arguments)
    try:
        args.action(args)
    except summarise.FatalLogError as error:
        print(error, file=sys.stderr)
        return 1
    except (AnalysisException, FileNotFoundError) as error:
        if (
            isinstance(error, AnalysisException)
            and error.getCondition() not in _PATH_ERROR_CLASSES
        ):
            raise
        print(error, file=sys.stderr)
        return 2
    return 0
