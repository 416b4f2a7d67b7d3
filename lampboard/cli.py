"""The command line: its arguments, its session and its exit status."""

import argparse
import inspect
import logging
import re
import sys
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager

from pyspark.errors import PySparkException
from pyspark.sql import SparkSession

from lampboard import commands
from lampboard.errors import InputError
from lampboard.queries.registry import discover_queries
from lampboard.schemas import CATALOG_COLUMNS
from lampboard.session import build_session
from lampboard.sources.directory import DEFAULT_HOST_MARKER
from lampboard.storage.scratch import remove_process_scratch
from lampboard.streaming.registry import STREAM_JOBS

_PATH_OPTION_HELP = {
    "landing": "folder of the landed Parquet tables",
    "manifest": "list of difficulty tables: a CSV file or a .parquet table",
    "directory": "directory of difficulty tables: a JSON file or a .parquet table of pages",
    "hash_map": "stored hash map: a folder of versions, a .json file or a .parquet table",
    "map_file": "one JSON object from hash to [type, id], or a folder that export-map wrote",
    "work": "folder for the finished stages of this run",
    "releases": "output folder of the build command",
    "package": "folder that the package command printed, or a copy of it",
    "output": "folder that receives a new version",
    "parameters": "local JSON file with landing, manifest, hash_map, work and other settings",
}

# How Spark reports a missing input, and a row on which a strict run stops.
_INPUT_ERROR_CONDITIONS = ("PATH_NOT_FOUND", "USER_RAISED_EXCEPTION")


def _renaming(text: str) -> tuple[str, str]:
    column, equals, name = text.partition("=")
    if not equals or column not in CATALOG_COLUMNS:
        raise argparse.ArgumentTypeError(
            f"expected COLUMN=NAME with a column of {CATALOG_COLUMNS}"
        )
    return column, name


def _output_header(text: str) -> tuple[str, ...]:
    if not (parts := re.fullmatch(r"(\w+)\.(\w+)=(.+)", text)):
        raise argparse.ArgumentTypeError("expected TABLE.COLUMN=NAME")
    return parts.groups()


def _add_rename_option(
    command: argparse.ArgumentParser, flag: str, meaning: str
) -> None:
    command.add_argument(
        flag,
        action="append",
        default=[],
        type=_renaming,
        metavar="COLUMN=NAME",
        help=meaning,
    )


def _add_choice_argument(
    command: argparse.ArgumentParser, choices: Mapping[str, object]
) -> None:
    command.add_argument(
        "name", choices=choices, metavar="name", help="one of those listed below"
    )
    summaries = {
        name: inspect.getdoc(choice).splitlines()[0] for name, choice in choices.items()
    }
    command.epilog = "\n".join(
        f"  {name:26}{summary}" for name, summary in summaries.items()
    )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="lampboard")
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add(
        run: Callable, *paths: str, choices: Mapping | None = None
    ) -> argparse.ArgumentParser:
        command = subparsers.add_parser(
            run.__name__.replace("_", "-"),
            help=run.__doc__,
            description=run.__doc__,
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        command.set_defaults(run=run)
        if choices:
            _add_choice_argument(command, choices)
        for name in paths:
            command.add_argument(name, help=_PATH_OPTION_HELP[name])
        return command

    build = add(commands.build, "landing", "manifest", "hash_map", "work", "output")
    build.add_argument(
        "--lenient", action="store_true", help="skip bad sources and grade levels"
    )
    build.add_argument(
        "--seed-map", help="map to start from while hash_map is an empty folder"
    )
    build.add_argument("--base", help="folder for the manifest's relative paths")
    build.add_argument(
        "--batches", type=int, help="shares of the feeds' files to collect in turn"
    )
    build.add_argument(
        "--take-over-cache",
        action="store_true",
        help="start from the landed cached_rankings and completed_items of a stopped run",
    )
    _add_rename_option(build, "--header", "a column's header in local tables")
    build.add_argument(
        "--output-header",
        action="append",
        default=[],
        type=_output_header,
        metavar="TABLE.COLUMN=NAME",
        help="the header to publish a column under",
    )
    refresh = add(commands.refresh, "parameters", "output")
    refresh.add_argument(
        "--delivery", type=int, action="append", help="apply only this batch_no"
    )

    add(commands.update_map, "parameters")
    add(commands.new_hashes, "parameters", "output")
    bootstrap = add(commands.bootstrap_map, "landing", "directory", "work", "output")
    bootstrap.add_argument(
        "--marker", default=DEFAULT_HOST_MARKER, help="text that selects a URL"
    )
    for command in (build, bootstrap):
        _add_rename_option(
            command, "--payload-key", "a column's key in downloaded tables"
        )
    add(commands.merge_maps, "landing", "hash_map", "work")
    add(commands.import_map, "map_file", "hash_map", "work")
    export_map = add(commands.export_map, "hash_map", "output")
    export_map.add_argument(
        "--single-file", action="store_true", help="write one JSON object"
    )

    export = add(commands.export, "releases", "manifest", "output")
    export.add_argument("--text-ids", action="store_true", help="sort item ids as text")
    add(commands.package, "releases", "hash_map", "output")
    add(commands.verify_package, "package")
    diff = add(commands.diff, "releases")
    add(commands.archive, "releases", "output")
    add(commands.validate_feed, "landing", "output")

    stream = add(commands.stream, "parameters", choices=STREAM_JOBS)
    stream.add_argument(
        "--every", metavar="INTERVAL", help="keep running, as in '5 minutes'"
    )
    stream.add_argument(
        "--files-per-batch", type=int, help="most new files per feed and batch"
    )
    query = add(commands.query, "landing", choices=discover_queries())
    for command in (diff, stream, query):
        command.add_argument(
            "--output", help="store all rows there instead of showing the first"
        )
    return parser


@contextmanager
def _spark_session() -> Iterator[SparkSession]:
    """The caller's session, or else a new one that leaves no scratch tables behind."""
    if active := SparkSession.getActiveSession():
        yield active
        return
    with build_session("lampboard") as spark:
        try:
            yield spark
        finally:
            remove_process_scratch(spark)


def _is_input_error(error: Exception) -> bool:
    if isinstance(error, PySparkException):
        return error.getCondition() in _INPUT_ERROR_CONDITIONS
    return isinstance(error, InputError | FileNotFoundError)


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command. Returns the exit status, which is 1 if an input needs repair."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("lampboard").setLevel(logging.INFO)
    with _spark_session() as spark:
        try:
            args.run(spark, args)
        except Exception as error:
            if not _is_input_error(error):
                raise
            print(f"lampboard: {error}", file=sys.stderr)
            return 1
    return 0
