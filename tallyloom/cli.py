"""Command-line entry points, for a shell or ``spark-submit``."""

import argparse
import inspect
import json
import logging
import sys
from collections.abc import Callable, Sequence
from datetime import date, datetime
from types import NoneType
from typing import Any, get_args, get_origin, get_type_hints

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from tallyloom.ingest.export import load_csv_folder
from tallyloom.jobs import discover_jobs
from tallyloom.quality.checks import ChecksFailed, enforce_checks
from tallyloom.quality.suite import build_source_checks
from tallyloom.reporting.reconciliation import finance_revenue_totals
from tallyloom.session import build_session
from tallyloom.sources.raw import RawTables, SourceError
from tallyloom.sources.store import TableStore
from tallyloom.warehouse.build import Warehouse

OPTION_TYPES = {
    bool: json.loads,
    int: int,
    str: str,
    date: date.fromisoformat,
    datetime: datetime.fromisoformat,
}


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run one command. The exit code is 1 if checks fail or a source is missing, and 2 for wrong usage."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(message)s")
    logging.getLogger("tallyloom").setLevel(logging.INFO)
    if args.command is _jobs:
        return _jobs()
    try:
        args.command(spark or build_session(), args)
    except (ChecksFailed, SourceError, LookupError) as error:
        print(f"error: {error}", file=sys.stderr)
        return 1
    except (ValueError, AnalysisException) as error:
        print(f"error: {error}", file=sys.stderr)
        return 2
    return 0


def _jobs() -> int:
    """List all jobs."""
    for name, job in discover_jobs().items():
        print(f"{name:36}{inspect.getdoc(job).splitlines()[0]}")
    return 0


def _job(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run one job by name."""
    jobs = discover_jobs()
    if args.name not in jobs:
        raise ValueError(f"there is no job {args.name}; the jobs command lists them")
    options = dict(_parse_option(jobs[args.name], option) for option in args.options)
    _output_result(jobs[args.name](spark, args.source, **options), args)


def _setup(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load a folder of nine CSV files, build the warehouse on them, and state the finance figure."""
    load_csv_folder(TableStore(spark, args.target), args.source)
    Warehouse(spark, args.target, args.target, args.prefix).run(full_refresh=True)
    _output_result(finance_revenue_totals(spark, args.target), args)


def _run(spark: SparkSession, args: argparse.Namespace) -> None:
    """Refresh the warehouse."""
    Warehouse(spark, args.source, args.target, args.prefix).run(args.full_refresh)


def _test(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run the tests of the built warehouse."""
    _get_published_warehouse(spark, args).test()


def _sql(spark: SparkSession, args: argparse.Namespace) -> None:
    """Answer a read-only query over the built warehouse."""
    _output_result(_get_published_warehouse(spark, args).catalog.sql(args.query), args)


def _check_sources(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run all checks on the raw feeds."""
    enforce_checks(build_source_checks(RawTables.of(spark, args.source)))


def _get_published_warehouse(
    spark: SparkSession, args: argparse.Namespace
) -> Warehouse:
    warehouse = Warehouse(spark, args.source, args.target, args.prefix)
    warehouse.publish()
    return warehouse


def _output_result(result: DataFrame, args: argparse.Namespace) -> None:
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(args.rows, truncate=60)


def _parse_option(job: Callable, option: str) -> tuple[str, Any]:
    """Turn ``name=text`` into an argument of the type that the job declares; commas separate list items."""
    name, _, text = option.partition("=")
    accepted = list(inspect.signature(job).parameters)[2:]
    if name not in accepted:
        raise ValueError(
            f"{job.__name__} has no option {name}; it has: {', '.join(accepted) or 'none'}"
        )
    kind = get_type_hints(job)[name]
    if NoneType in get_args(kind):
        kind = get_args(kind)[0]
    if get_origin(kind) is Sequence:
        return name, [OPTION_TYPES[get_args(kind)[0]](item) for item in text.split(",")]
    return name, OPTION_TYPES[kind](text)


def _build_parser() -> argparse.ArgumentParser:
    source, warehouse, result = (
        argparse.ArgumentParser(add_help=False) for _ in range(3)
    )
    source.add_argument(
        "--source",
        required=True,
        help="folder of the raw tables (for setup: of the CSV files)",
    )
    warehouse.add_argument(
        "--target", required=True, help="folder of the warehouse's tables"
    )
    warehouse.add_argument(
        "--prefix", default="", help="prefix of the warehouse's catalog namespaces"
    )
    result.add_argument(
        "--output",
        help="write the whole result to this new Parquet folder instead of showing it",
    )
    result.add_argument("--rows", type=int, default=40, help="how many rows to show")

    parser = argparse.ArgumentParser(
        prog="tallyloom", description="Order, shipment and refund analytics."
    )
    commands = parser.add_subparsers(required=True, metavar="command")

    def add(
        command: Callable, *parents: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        added = commands.add_parser(
            command.__name__[1:].replace("_", "-"),
            parents=parents,
            help=command.__doc__,
        )
        added.set_defaults(command=command)
        return added

    add(_setup, source, warehouse, result)
    add(_run, source, warehouse).add_argument(
        "--full-refresh", action="store_true", help="ignore stored tables"
    )
    add(_test, source, warehouse)
    add(_sql, source, warehouse, result).add_argument("query")
    add(_check_sources, source)
    add(_jobs)
    job = add(_job, source, result)
    job.add_argument("name")
    job.add_argument(
        "options",
        nargs="*",
        metavar="option=value",
        help="the job's parameters, such as target=FOLDER",
    )
    return parser
