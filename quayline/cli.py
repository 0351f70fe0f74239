"""The ``quayline`` command: extract, load, inspect and analyse supply-chain data on Spark."""

from __future__ import annotations

import inspect
import logging
import sys
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from quayline.operators.shaping import ColumnMismatchError
from quayline.plans import exports, extracts, incremental, inspection, loading
from quayline.plans.standardize import standardize
from quayline.queries.catalog import all_queries
from quayline.schema.feeds import FEED_COLUMNS, REGISTER_COLUMNS
from quayline.schema.tables import TABLES
from quayline.session import build_session
from quayline.sources.csv_files import read_csv
from quayline.sources.csv_tables import CsvFolder, IncompleteTableError
from quayline.sources.inputs import FEED, REGISTER, Inputs, read_source
from quayline.sources.store import PublishConflictError, Store
from quayline.streaming import (
    carrier_delays,
    csv_ingest,
    demand_load,
    feed_validation,
    feedback,
    order_matching,
    reorder_alerts,
    shipment_tracking,
)
from quayline.streaming.runner import (
    BATCH_BYTES,
    read_feed_stream,
    read_register_stream,
)

Command = Callable[[SparkSession, Namespace], None]

SOURCE_COLUMNS = {FEED: FEED_COLUMNS, REGISTER: REGISTER_COLUMNS}
FEED_EXPORTS = {
    "logistics_data": exports.logistics,
    "product_catalog": exports.product_catalog,
    "warehouse_directory": exports.warehouse_directory,
    "calendar_features": exports.with_calendar_features,
}
FEED_STREAMS = {
    "feed_validation": feed_validation.start,
    "demand_load": demand_load.start,
    "shipment_tracking": shipment_tracking.start,
    "reorder_alerts": reorder_alerts.start,
    "carrier_delays": carrier_delays.start,
    "feedback": feedback.start,
}


class UsageError(ValueError):
    """Raised for an invalid combination of command-line arguments."""


# User-actionable errors, reported without a stack trace.
EXPECTED_ERRORS = (
    UsageError,
    AnalysisException,
    ColumnMismatchError,
    FileExistsError,
    FileNotFoundError,
    IncompleteTableError,
    PublishConflictError,
    loading.CascadeNotAllowedError,
    loading.LoadValidationError,
)


def _read_feed(spark: SparkSession, args: Namespace) -> DataFrame:
    return read_source(spark, args.feed, FEED_COLUMNS, args.date_pattern)


def _register_path(args: Namespace) -> str:
    if args.register is None:
        raise UsageError("This job also needs --register")
    return args.register


def _read_register(spark: SparkSession, args: Namespace) -> DataFrame:
    return read_source(spark, _register_path(args), REGISTER_COLUMNS, args.date_pattern)


def _load_options(args: Namespace) -> loading.LoadOptions:
    return loading.LoadOptions(
        strict=args.strict,
        recreate=args.recreate,
        cascade=args.cascade,
        filters=dict(args.filter),
        date_pattern=args.date_pattern,
        load_id=args.load_id,
        shown_duplicates=args.duplicates,
    )


def _save_or_show(df: DataFrame, args: Namespace) -> None:
    if args.save:
        df.write.parquet(args.save)
    else:
        df.show(args.rows, truncate=False)


def convert(spark: SparkSession, args: Namespace) -> None:
    """Convert the CSV sources to Parquet tables in a new data folder."""
    target = Inputs(spark, args.data)
    _read_feed(spark, args).write.parquet(target.path(FEED))
    if args.register:
        _read_register(spark, args).write.parquet(target.path(REGISTER))


def rewrite(spark: SparkSession, args: Namespace) -> None:
    """Rewrite one source's raw CSV as ordered CSV with ISO dates."""
    columns = SOURCE_COLUMNS[args.source]
    target = CsvFolder(spark, args.out)
    count = standardize(args.csv, columns, args.date_pattern, target, args.source)
    print(f"{args.source}: {count} rows")


def extract(spark: SparkSession, args: Namespace) -> None:
    """Split the feed and the order register into the seven CSV extracts."""
    extract_dfs = extracts.build_extracts(
        _read_feed(spark, args), _read_register(spark, args)
    )
    for table, count in extracts.write_extracts(
        extract_dfs, CsvFolder(spark, args.extracts)
    ).items():
        print(f"{extracts.EXTRACT_NAMES[table]}: {count} rows")


def export(spark: SparkSession, args: Namespace) -> None:
    """Export one analyst dataset as CSV, directly from the sources."""
    if args.name in FEED_EXPORTS:
        df = FEED_EXPORTS[args.name](_read_feed(spark, args))
    else:
        df = exports.build_vendor_orders(
            _read_register(spark, args), _read_feed(spark, args)
        )
    count = exports.write_export(
        df, CsvFolder(spark, args.out), args.name, args.in_source_order
    )
    print(f"{args.name}: {count} rows")


def load(spark: SparkSession, args: Namespace) -> None:
    """Replace the store's tables from a folder of CSV extracts."""
    report = loading.load_store(spark, args.extracts, args.store, _load_options(args))
    report.summary().show(truncate=False)


def load_table(spark: SparkSession, args: Namespace) -> None:
    """Replace one table of the store from a CSV file."""
    report = loading.load_csv(
        Store(spark, args.store), args.table, args.csv, _load_options(args)
    )
    print(
        f"{args.table}: {report.staged[args.table].audit() if report.staged else 'skipped'}"
    )


def append(spark: SparkSession, args: Namespace) -> None:
    """Append CSV rows with new keys to a table, without rewriting it."""
    spec = TABLES[args.table]
    df = read_csv(spark, args.csv, extracts.get_extract_schema(spec))
    print(
        f"{args.table}: {incremental.append_rows(Store(spark, args.store), spec, df).audit()}"
    )


def build(spark: SparkSession, args: Namespace) -> None:
    """Extract from the sources and load the store in one run."""
    sources = _read_feed(spark, args), _read_register(spark, args)
    report = loading.extract_and_load(
        *sources, args.extracts, args.store, _load_options(args)
    )
    report.summary().show(truncate=False)


def merge(spark: SparkSession, args: Namespace) -> None:
    """Upsert CSV extracts into the store by key, keeping unmatched existing rows."""
    extract_dfs = extracts.read_extracts(CsvFolder(spark, args.extracts))
    incremental.merge_extracts(Store(spark, args.store), extract_dfs).show(
        truncate=False
    )


def describe(spark: SparkSession, args: Namespace) -> None:
    """Print each table's definition, row count and first rows."""
    for report in inspection.inspect_store(Store(spark, args.store)):
        print(f"{report.definition}: {report.error or f'{report.row_count} rows'}")
        for row in report.preview:
            print("   ", " | ".join(map(str, row.values())))


def sql(spark: SparkSession, args: Namespace) -> None:
    """Run a SQL query over the store's tables."""
    _save_or_show(Store(spark, args.store).current().sql(args.statement), args)


def tidy(spark: SparkSession, args: Namespace) -> None:
    """Compact tables and list the data folders that the latest release no longer uses."""
    store = Store(spark, args.store)
    for table in args.compact:
        incremental.compact(store, table)
    for folder in store.unused_folders():
        print(folder)


def stream(spark: SparkSession, args: Namespace) -> None:
    """Run a streaming job that updates store tables from files in a landing folder."""
    store = Store(spark, args.store)
    batch_bytes = args.batch_bytes
    if args.job == "csv_ingest":
        query = csv_ingest.start(args.landing, store, args.interval, batch_bytes)
    elif args.job == "order_matching":
        orders = read_register_stream(spark, _register_path(args), batch_bytes)
        events = read_feed_stream(spark, args.landing, batch_bytes)
        query = order_matching.start(orders, events, store, args.interval)
    else:
        query = FEED_STREAMS[args.job](
            read_feed_stream(spark, args.landing, batch_bytes), store, args.interval
        )
    query.awaitTermination()


def _parse_parameter(default: object, text: str) -> object:
    """Parse a parameter string into the type of its default value."""
    if isinstance(default, date):
        return type(default).fromisoformat(text)
    if isinstance(default, (int, float)):
        return type(default)(text)
    return tuple(text.split(",")) if isinstance(default, tuple) else text


def run(spark: SparkSession, args: Namespace) -> None:
    """Run a predefined query over a data folder."""
    query = all_queries()[args.query]
    parameters = inspect.signature(query).parameters
    query_kwargs = {}
    for name, text in args.set:
        if name not in parameters:
            raise UsageError(f"{args.query} has no parameter named {name}")
        query_kwargs[name] = _parse_parameter(parameters[name].default, text)
    _save_or_show(query(spark, args.data, **query_kwargs), args)


def _list_queries() -> None:
    for name, query in all_queries().items():
        parameters = list(inspect.signature(query).parameters)[2:]
        print(f"{name}({', '.join(parameters)}): {query.__doc__}")


def _parse_key_value(text: str) -> tuple[str, str]:
    name, value = text.split("=", 1)
    return name, value


def _key_value_option(metavar: str, help_text: str) -> dict:
    return dict(
        type=_parse_key_value,
        action="append",
        default=[],
        metavar=metavar,
        help=help_text,
    )


def _flag_option(help_text: str) -> dict:
    return dict(action="store_true", help=help_text)


ARGUMENTS = {
    "--feed": dict(
        required=True, help="the wide feed, as a Parquet or CSV file or folder"
    ),
    "--register": dict(help="the order register, as a Parquet or CSV file or folder"),
    "--data": dict(required=True, help="the data folder"),
    "--extracts": dict(required=True, help="the folder of CSV extracts"),
    "--store": dict(required=True, help="the root folder of the store"),
    "--out": dict(required=True, help="the folder to write to"),
    "--in-source-order": _flag_option("sort the rows into the order of their source"),
    "--recreate": _flag_option("drop every table of the store first"),
    "--strict": _flag_option("refuse the whole load if any row breaks a rule"),
    "--cascade": _flag_option("allow deleting the rows that refer to a replaced table"),
    "--filter": _key_value_option(
        "COLUMN=SQL", "drop rows whose value the query does not return"
    ),
    "--date-pattern": dict(help="how dates are spelled, if not in ISO 8601"),
    "--load-id": dict(help="a name under which a stopped load can be resumed"),
    "--duplicates": dict(
        type=int, default=5, help="how many duplicate rows to show per table"
    ),
    "--batch-bytes": dict(
        type=int, default=BATCH_BYTES, help="the most to read in one batch"
    ),
    "--compact": dict(nargs="+", default=[], metavar="TABLE", help="tables to rewrite"),
    "--landing": dict(required=True, help="the folder to watch"),
    "--interval": dict(help="such as '1 minute'; without it, catch up and stop"),
    "--set": _key_value_option("NAME=VALUE", "a parameter of the query"),
    "--save": dict(help="write the whole result to this new Parquet folder"),
    "--rows": dict(type=int, default=20, help="how many rows to print"),
    "name": dict(choices=[*FEED_EXPORTS, "vendor_order_data"]),
    "job": dict(choices=[*FEED_STREAMS, "order_matching", "csv_ingest"]),
    "table": dict(choices=TABLES),
    "source": dict(choices=SOURCE_COLUMNS),
    "csv": dict(help="a header CSV file, or a folder of them"),
    "statement": dict(help="the SQL text"),
    "query": dict(
        choices=all_queries(), metavar="QUERY", help="a name from 'quayline list'"
    ),
}
_SOURCE_ARGS = ("--feed", "--register", "--date-pattern")
_LOAD_ARGS = (
    "--recreate",
    "--strict",
    "--cascade",
    "--filter",
    "--load-id",
    "--duplicates",
)
_STREAM_ARGS = ("--interval", "--batch-bytes")
_OUTPUT_ARGS = ("--save", "--rows")

COMMANDS: dict[str, tuple[Command, Sequence[str]]] = {
    "convert": (convert, (*_SOURCE_ARGS, "--data")),
    "standardize": (rewrite, ("source", "csv", "--date-pattern", "--out")),
    "extract": (extract, (*_SOURCE_ARGS, "--extracts")),
    "export": (export, ("name", *_SOURCE_ARGS, "--out", "--in-source-order")),
    "load": (load, ("--extracts", "--store", "--date-pattern", *_LOAD_ARGS)),
    "load-table": (
        load_table,
        ("table", "csv", "--store", "--date-pattern", *_LOAD_ARGS),
    ),
    "append": (append, ("table", "csv", "--store")),
    "build": (build, (*_SOURCE_ARGS, "--extracts", "--store", *_LOAD_ARGS)),
    "merge": (merge, ("--extracts", "--store")),
    "inspect": (describe, ("--store",)),
    "sql": (sql, ("statement", "--store", *_OUTPUT_ARGS)),
    "tidy": (tidy, ("--store", "--compact")),
    "stream": (stream, ("job", "--landing", "--register", "--store", *_STREAM_ARGS)),
    "run": (run, ("query", "--data", "--set", *_OUTPUT_ARGS)),
}


def build_parser() -> ArgumentParser:
    """Build the argument parser with all subcommands."""
    parser = ArgumentParser(prog="quayline", description=__doc__)
    parser.add_argument(
        "--master", help="the Spark master, if spark-submit does not give one"
    )
    parser.add_argument("--conf", **_key_value_option("NAME=VALUE", "a Spark setting"))
    subparsers = parser.add_subparsers(dest="command", required=True)
    for name, (command, arguments) in COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        for argument in arguments:
            subparser.add_argument(argument, **ARGUMENTS[argument])
    subparsers.add_parser(
        "list", help="List the ready-made queries with their parameters."
    )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    args = build_parser().parse_args(argv)
    if args.command == "list":
        _list_queries()
        return 0
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("quayline").setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or build_session(
        args.master, dict(args.conf)
    )
    command, _ = COMMANDS[args.command]
    try:
        command(spark, args)
    except EXPECTED_ERRORS as error:
        if isinstance(error, loading.LoadValidationError):
            error.report.rejections().show(truncate=False)
        print(f"quayline: {str(error).splitlines()[0]}", file=sys.stderr)
        return 1
    return 0
