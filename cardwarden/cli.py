"""Run the daily job, rebuild or query a warehouse in SQL, or run a named query."""

from __future__ import annotations

import argparse
import inspect
import logging
import sys
from collections.abc import Callable, Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame

from cardwarden.functions.clock import run_time_of, utc_now
from cardwarden.plans.daily import (
    DAILY_TABLES,
    DailyJob,
    IncompleteDeliveryError,
    OutOfOrderRunError,
    wall_clock,
)
from cardwarden.plans.loading import IMMEDIATE_CLOSE_LOADER, HISTORY_LOADER
from cardwarden.plans.rebuild import FACT_SOURCES, rebuild
from cardwarden.plans.staging import CorruptDeliveryError
from cardwarden.registry import PACKAGES, get_all_queries, discover_queries
from cardwarden.runtime import build_session
from cardwarden.sources.catalog import DEFAULT_SCHEMA, SchemaInUseError
from cardwarden.sources.inbox import parse_business_date
from cardwarden.sources.warehouse import Warehouse

HISTORY_POLICIES = {
    "standard": HISTORY_LOADER,
    "close-on-sight": IMMEDIATE_CLOSE_LOADER,
}

# Date options forwarded as keyword arguments to the named queries that accept them.
_QUERY_DATE_OPTIONS = ("run_date", "loaded_through", "train_before")


class MissingOptionError(Exception):
    """Raised when a named query requires a date option that was not provided."""


def _parse_date_arg(token: str) -> date:
    try:
        return parse_business_date(token)
    except ValueError as error:
        raise argparse.ArgumentTypeError(str(error)) from error


def _parse_clock_arg(text: str) -> Callable[[date], datetime]:
    if text == "now":
        return wall_clock
    fixed_time = datetime.fromisoformat(text)
    return lambda _: fixed_time


def _handle_run(options: argparse.Namespace) -> None:
    warehouse = Warehouse(build_session(), options.warehouse, options.opening)
    settings = (
        HISTORY_POLICIES[options.history],
        options.run_time,
        options.strict,
        options.schema,
    )
    job = DailyJob(
        warehouse, options.inbox, options.archive, options.masters, *settings
    )
    if options.single_run:
        job.consume_all(options.date or utc_now().date())
    elif options.date:
        job.run(options.date)
    else:
        job.catch_up()


def _handle_rebuild(options: argparse.Namespace) -> None:
    rebuild(
        Warehouse(build_session(), options.warehouse, options.opening), options.archive
    )


def _handle_sql(options: argparse.Namespace) -> None:
    warehouse = Warehouse(build_session(), options.warehouse, options.opening)
    warehouse.register_views([*DAILY_TABLES, FACT_SOURCES])
    _write_or_show(warehouse.spark.sql(options.statement), options)


def _handle_query(options: argparse.Namespace) -> None:
    query = get_all_queries()[options.name]
    date_kwargs = {
        name: getattr(options, name)
        for name in _QUERY_DATE_OPTIONS
        if name in inspect.signature(query).parameters
    }
    for name, value in date_kwargs.items():
        if value is None:
            raise MissingOptionError(f"{options.name} needs --{name.replace('_', '-')}")
    _write_or_show(query(build_session(), options.data, **date_kwargs), options)


def _handle_list(options: argparse.Namespace) -> None:
    for package in PACKAGES:
        print(package)
        for name, query in discover_queries(package).items():
            print(f"  {name}: {query.__doc__.splitlines()[0]}")


def _write_or_show(result: DataFrame, options: argparse.Namespace) -> None:
    if options.output:
        result.write.parquet(options.output)
    else:
        result.show(options.rows, truncate=False)


def _build_parser() -> argparse.ArgumentParser:
    warehouse_parser = argparse.ArgumentParser(add_help=False)
    warehouse_parser.add_argument(
        "--warehouse", required=True, help="folder of the stored tables"
    )
    warehouse_parser.add_argument(
        "--opening",
        help="folder of existing <table>.parquet data that the warehouse continues",
    )
    output_parser = argparse.ArgumentParser(add_help=False)
    output_parser.add_argument(
        "--output",
        help="new folder for the whole result as Parquet, instead of showing it",
    )
    output_parser.add_argument(
        "--rows", type=int, default=20, help="number of rows to show"
    )

    parser = argparse.ArgumentParser(prog="cardwarden", description=__doc__)
    subparsers = parser.add_subparsers(required=True)

    run_parser = subparsers.add_parser(
        "run", parents=[warehouse_parser], help="run the daily job"
    )
    run_parser.add_argument(
        "date",
        nargs="?",
        type=_parse_date_arg,
        help="DDMMYYYY; by default every date that is due",
    )
    run_parser.add_argument(
        "--inbox", required=True, help="folder that the branches deliver to"
    )
    run_parser.add_argument(
        "--archive", required=True, help="folder that consumed files are moved to"
    )
    run_parser.add_argument(
        "--masters",
        required=True,
        help="folder with the cards, accounts and cardholders tables",
    )
    run_parser.add_argument(
        "--history",
        choices=HISTORY_POLICIES,
        default="standard",
        help="how terminal history is kept",
    )
    run_parser.add_argument(
        "--run-time",
        type=_parse_clock_arg,
        default=run_time_of,
        help="'now' or a time; by default each date's end",
    )
    run_parser.add_argument(
        "--strict",
        action="store_true",
        help="stop at a damaged workbook instead of setting it aside",
    )
    run_parser.add_argument(
        "--single-run",
        action="store_true",
        help="consume the due files of all dates in one run",
    )
    run_parser.add_argument(
        "--schema",
        default=DEFAULT_SCHEMA,
        help="catalog schema that shows the live tables",
    )
    run_parser.set_defaults(command=_handle_run)

    rebuild_parser = subparsers.add_parser(
        "rebuild",
        parents=[warehouse_parser],
        help="restore a new warehouse from the archive",
    )
    rebuild_parser.add_argument(
        "--archive", required=True, help="folder of the consumed files"
    )
    rebuild_parser.set_defaults(command=_handle_rebuild)

    sql_parser = subparsers.add_parser(
        "sql",
        parents=[warehouse_parser, output_parser],
        help="run a SQL statement over a warehouse",
    )
    sql_parser.add_argument("statement")
    sql_parser.set_defaults(command=_handle_sql)

    query_parser = subparsers.add_parser(
        "query", parents=[output_parser], help="run a named query"
    )
    query_parser.add_argument(
        "name", choices=get_all_queries(), metavar="name", help="see the list command"
    )
    query_parser.add_argument(
        "--data", required=True, help="folder of <table>.parquet data"
    )
    query_parser.add_argument(
        "--run-date",
        type=_parse_date_arg,
        default=utc_now().date(),
        help="DDMMYYYY; by default today",
    )
    query_parser.add_argument(
        "--loaded-through",
        type=_parse_date_arg,
        help="DDMMYYYY: the last date that the facts hold",
    )
    query_parser.add_argument(
        "--train-before",
        type=datetime.fromisoformat,
        help="the time at which training data ends",
    )
    query_parser.set_defaults(command=_handle_query)

    subparsers.add_parser("list", help="list the named queries").set_defaults(
        command=_handle_list
    )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("cardwarden").setLevel(logging.INFO)
    try:
        options.command(options)
    except (
        IncompleteDeliveryError,
        CorruptDeliveryError,
        OutOfOrderRunError,
        SchemaInUseError,
        MissingOptionError,
        FileNotFoundError,
    ) as error:
        print(f"cardwarden: {error}", file=sys.stderr)
        return 1
    return 0
