"""The command line: run a job by name, reduce key-tab-value files, or watch a folder with a stream.

A job's keyword-only parameters become CLI options, so ``count_greater`` is set with ``--count-greater``.
Master, memory and ``spark.checkpoint.dir`` come from ``spark-submit`` or ``spark-defaults.conf``.
"""

import argparse
import inspect
import logging
import sys
import typing
from collections.abc import Callable, Collection, Sequence
from datetime import date
from enum import Enum

from pyspark.sql import DataFrame, SparkSession

from basketweave.catalog import STREAMING_JOBS, Job, discover_jobs
from basketweave.functions.caps import DEFAULT_ITEM_SET_MAX
from basketweave.plans.text.reducers import (
    reduce_files,
    reduce_files_by_number,
    reduce_files_strictly,
)
from basketweave.sources.results import write_parquet
from basketweave.streaming.jobs import StreamJob

# Reducer flags, matched case-insensitively.
_REDUCER_FLAGS = ("-ITEM_SET_MAX", "-generic")


def main(argv: Sequence[str] | None = None) -> None:
    """Run the command in ``argv`` on the active Spark session, or on a new one."""
    args = parse_arguments(sys.argv[1:] if argv is None else argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("basketweave").setLevel(logging.INFO)
    spark = SparkSession.builder.appName(f"basketweave {args.command}").getOrCreate()
    try:
        args.run(spark, args)
    except (ValueError, FileExistsError) as error:
        sys.exit(f"basketweave {args.command}: {error}")


def parse_arguments(argv: Sequence[str]) -> argparse.Namespace:
    parser = argparse.ArgumentParser(
        prog="basketweave", description=__doc__.splitlines()[0]
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")

    reduce_parser = _add_reducer(subparsers, "reduce", reduce_files)
    reduce_parser.add_argument(
        "-generic",
        dest="reducer",
        action="store_const",
        const=reduce_files_strictly,
        help="strict mode: refuse every file that has a line other than key, tab, value",
    )
    _add_reducer(subparsers, "reduce_by_number", reduce_files_by_number)
    for name, job in sorted(discover_jobs().items()):
        _add_job(subparsers, name, job)
    for name, job_class in STREAMING_JOBS.items():
        _add_streaming_job(subparsers, name, job_class)

    canonical_flags = {flag.lower(): flag for flag in _REDUCER_FLAGS}
    return parser.parse_args([canonical_flags.get(arg.lower(), arg) for arg in argv])


def _add_command(
    subparsers: argparse.Action, name: str, function: Callable
) -> argparse.ArgumentParser:
    """Add a subcommand with help text from the docstring of ``function`` and options from its signature."""
    docstring = inspect.getdoc(function)
    parser = subparsers.add_parser(
        name, help=docstring.splitlines()[0].replace("%", "%%"), description=docstring
    )
    for option in _get_keyword_options(function):
        flag = "--" + option.name.replace("_", "-")
        parser.add_argument(
            flag,
            default=option.default,
            help="default: %(default)s",
            **_argparse_kwargs_for(option.annotation),
        )
    return parser


def _add_reducer(
    subparsers: argparse.Action, name: str, reducer: Callable[..., DataFrame]
) -> argparse.ArgumentParser:
    def run(spark: SparkSession, args: argparse.Namespace) -> None:
        args.reducer(spark, args.input, args.output, args.item_set_max)

    parser = _add_command(subparsers, name, reducer)
    parser.add_argument("input", help="a text file, or a folder of them")
    parser.add_argument("output", help="the folder that receives pairs/ and rejected/")
    parser.add_argument(
        "-ITEM_SET_MAX",
        dest="item_set_max",
        type=int,
        default=DEFAULT_ITEM_SET_MAX,
        metavar="PAIRS",
        help="the most pairs that one basket may give (default: %(default)s)",
    )
    parser.set_defaults(run=run, reducer=reducer)
    return parser


def _add_job(subparsers: argparse.Action, name: str, job: Job) -> None:
    def run(spark: SparkSession, args: argparse.Namespace) -> None:
        result = job(spark, args.data, **_get_option_values(job, args))
        if args.save:
            result = write_parquet(result, args.save)
        if args.show:
            result.show(args.show, truncate=False)

    parser = _add_command(subparsers, name, job)
    parser.add_argument(
        "--data",
        metavar="FOLDER",
        help="holds <table>.parquet; without it, the catalog is read",
    )
    parser.add_argument(
        "--save", metavar="FOLDER", help="write the returned rows there as Parquet"
    )
    parser.add_argument(
        "--show",
        type=int,
        default=20,
        metavar="ROWS",
        help="rows to print (default: %(default)s)",
    )
    parser.set_defaults(run=run)


def _add_streaming_job(
    subparsers: argparse.Action, name: str, job_class: type[StreamJob]
) -> None:
    def run(spark: SparkSession, args: argparse.Namespace) -> None:
        job = job_class(
            spark, args.feed, args.folder, **_get_option_values(job_class, args)
        )
        job.run(args.every)
        job.result().show(truncate=False)

    parser = _add_command(subparsers, name, job_class)
    parser.add_argument("feed", help="the folder in which files arrive")
    parser.add_argument(
        "folder", help="the job's own folder, for checkpoints, state and results"
    )
    parser.add_argument(
        "--every",
        metavar="INTERVAL",
        help="such as '5 minutes'; without it, catch up and stop",
    )
    parser.set_defaults(run=run)


def _get_keyword_options(function: Callable) -> list[inspect.Parameter]:
    return [
        option
        for option in inspect.signature(function).parameters.values()
        if option.kind is option.KEYWORD_ONLY
    ]


def _get_option_values(
    function: Callable, args: argparse.Namespace
) -> dict[str, object]:
    return {
        option.name: getattr(args, option.name)
        for option in _get_keyword_options(function)
    }


def _argparse_kwargs_for(annotation: type) -> dict[str, object]:
    """Return the ``add_argument`` keyword arguments for an option with this type annotation."""
    type_args = typing.get_args(annotation)
    if typing.get_origin(annotation) in (Sequence, Collection):
        return {"nargs": "*", **_argparse_kwargs_for(type_args[0])}
    if type_args:
        return _argparse_kwargs_for(type_args[0])
    if issubclass(annotation, Enum):
        return {"type": annotation, "choices": list(annotation)}
    return {"type": date.fromisoformat if annotation is date else annotation}
