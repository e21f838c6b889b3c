"""Command-line interface. See `python -m mastline --help`."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from mastline.catalogue import discover_queries
from mastline.history.indicators import refresh_mart
from mastline.plans import models
from mastline.plans.build import build, check_published
from mastline.plans.collect import (
    collect,
    load_csv_folder,
    report_frame,
    unused_folders,
)
from mastline.plans.conversion import BY_ARCHIVE, BY_FILE_NAME, Pace
from mastline.session import session_builder
from mastline.sources.archives import read_landing
from mastline.sources.storage import create_literal_df, write_parquet
from mastline.sources.warehouse import Warehouse


class CommandResult(NamedTuple):
    result: DataFrame
    passed: bool = True


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command. The exit status is 1 if a data check failed."""
    options = _build_parser().parse_args(argv)
    if options.command is None:
        for name, query in discover_queries().items():
            print(f"{name:30} {query.__doc__.splitlines()[0]}")
        return 0

    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("mastline").setLevel(logging.INFO)
    result, passed = options.command(session_builder().getOrCreate(), options)
    if options.output:
        write_parquet(result, options.output)
    else:
        result.show(options.rows, truncate=False)
    return 0 if passed else 1


def _collect(spark: SparkSession, options: argparse.Namespace) -> CommandResult:
    """Load the landed archives into the four raw tables."""
    warehouse = Warehouse(spark, options.warehouse)
    archives = read_landing(spark, options.landing)
    report = collect(
        warehouse,
        archives,
        options.refresh,
        key=options.key,
        pace=Pace(options.bytes_per_load),
    )
    return CommandResult(report_frame(spark, report))


def _load_csv(spark: SparkSession, options: argparse.Namespace) -> CommandResult:
    """Load a directory of CSV files as a typed raw table."""
    warehouse = Warehouse(spark, options.warehouse)
    table = options.table
    row_count = load_csv_folder(
        warehouse,
        options.folder,
        table,
        options.separator,
        options.null_token,
        options.schema,
    )
    return CommandResult(
        create_literal_df(
            spark, [(f"raw.{table}", row_count)], "table_name string, row_count bigint"
        )
    )


def _run(spark: SparkSession, options: argparse.Namespace) -> CommandResult:
    """Build the eight models from the raw tables."""
    warehouse = Warehouse(spark, options.warehouse)
    models.publish(warehouse)
    return CommandResult(models.describe_models(warehouse))


def _test(spark: SparkSession, options: argparse.Namespace) -> CommandResult:
    """Run the data checks, without rebuilding anything."""
    report = check_published(_attach_warehouse(spark, options))
    return CommandResult(report.to_frame(spark), report.passed)


def _build(spark: SparkSession, options: argparse.Namespace) -> CommandResult:
    """Run the full pipeline: collect, run and test."""
    warehouse = Warehouse(spark, options.warehouse)
    archives = read_landing(spark, options.landing)
    batch_limits = Pace(options.bytes_per_load)
    build_result = build(
        warehouse,
        archives,
        options.refresh,
        options.gated,
        key=options.key,
        pace=batch_limits,
    )
    return CommandResult(build_result.statuses(spark), build_result.passed)


def _update(spark: SparkSession, options: argparse.Namespace) -> CommandResult:
    """Add indicator rows and rebuild only the affected months of the mart."""
    periods = refresh_mart(
        _attach_warehouse(spark, options),
        spark.read.parquet(options.updates),
        options.load_id,
    )
    return CommandResult(
        create_literal_df(
            spark, [(period,) for period in periods], "rebuilt_period int"
        )
    )


def _sql(spark: SparkSession, options: argparse.Namespace) -> CommandResult:
    """Run a SQL statement over the raw tables and models."""
    _attach_warehouse(spark, options)
    return CommandResult(spark.sql(options.statement))


def _docs(spark: SparkSession, options: argparse.Namespace) -> CommandResult:
    """Describe the models: their columns, checks and inputs."""
    return CommandResult(models.dictionary(_attach_warehouse(spark, options)))


def _unused(spark: SparkSession, options: argparse.Namespace) -> CommandResult:
    """List the directories of superseded tables and conversions, which are safe to delete when no job is running."""
    unused_dirs = unused_folders(Warehouse(spark, options.warehouse))
    return CommandResult(
        create_literal_df(spark, [(path,) for path in unused_dirs], "folder string")
    )


def _query(spark: SparkSession, options: argparse.Namespace) -> CommandResult:
    """Run a built-in query over a directory of Parquet tables or a loaded warehouse."""
    query = discover_queries()[options.name]
    if options.warehouse is None:
        return CommandResult(query(spark, options.data))
    if "location" not in inspect.signature(query).parameters:
        raise SystemExit(
            f"{options.name} keeps nothing between runs, so it takes no --warehouse"
        )
    return CommandResult(query(spark, options.data, location=options.warehouse))


def _attach_warehouse(spark: SparkSession, options: argparse.Namespace) -> Warehouse:
    warehouse = Warehouse(spark, options.warehouse)
    models.attach(warehouse)
    return warehouse


def _build_parser() -> argparse.ArgumentParser:
    output_parser, warehouse_parser, landing_parser = (
        argparse.ArgumentParser(add_help=False) for _ in range(3)
    )
    output_parser.add_argument(
        "--output",
        help="write the whole result to this new Parquet folder instead of showing it",
    )
    output_parser.add_argument(
        "--rows", type=int, default=100, help="how many rows to show"
    )
    warehouse_parser.add_argument(
        "--warehouse", required=True, help="the folder that holds the warehouse"
    )
    landing_parser.add_argument(
        "--landing",
        required=True,
        help="a folder of ZIP files, or a Parquet table of archives",
    )
    landing_parser.add_argument(
        "--refresh",
        action="store_true",
        help="convert archives again that were converted before",
    )
    landing_parser.add_argument(
        "--bytes-per-load",
        type=int,
        default=Pace.bytes_per_load,
        help="secure the work after so many archive bytes",
    )
    landing_parser.add_argument(
        "--by-file-name",
        dest="key",
        action="store_const",
        const=BY_FILE_NAME,
        default=BY_ARCHIVE,
        help="take archives of one name for versions of one file, and load only one of them",
    )

    parser = argparse.ArgumentParser(
        prog="mastline", description="A warehouse for mobile-network open data."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, handler: Callable, *parents: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, parents=[*parents, output_parser]
        )
        subparser.set_defaults(command=handler)
        return subparser

    add_command("collect", _collect, landing_parser, warehouse_parser)
    csv_parser = add_command("load-csv", _load_csv, warehouse_parser)
    csv_parser.add_argument(
        "--folder", required=True, help="UTF-8 files that all have the same header"
    )
    csv_parser.add_argument(
        "--table", required=True, help="the name of the table in the schema raw"
    )
    csv_parser.add_argument(
        "--separator", default=";", help="the character between fields"
    )
    csv_parser.add_argument(
        "--null-token",
        action="append",
        default=[],
        help="a text that stands for a missing value",
    )
    csv_parser.add_argument(
        "--schema",
        help="types such as 'ano int, mes int'; without it they are inferred",
    )
    add_command("run", _run, warehouse_parser)
    add_command("test", _test, warehouse_parser)
    build_parser = add_command("build", _build, landing_parser, warehouse_parser)
    build_parser.add_argument(
        "--gated",
        action="store_true",
        help="hold back marts whose inputs fail their checks",
    )
    update_parser = add_command("update", _update, warehouse_parser)
    update_parser.add_argument(
        "--updates",
        required=True,
        help="Parquet files with the columns of the raw indicators",
    )
    update_parser.add_argument(
        "--load-id",
        required=True,
        help="a name for these rows; using it again replaces them",
    )
    add_command("sql", _sql, warehouse_parser).add_argument("statement")
    add_command("docs", _docs, warehouse_parser)
    add_command("unused", _unused, warehouse_parser)
    query_parser = add_command("query", _query)
    query_parser.add_argument(
        "name",
        choices=discover_queries(),
        metavar="name",
        help="one of those that `list` shows",
    )
    query_parser.add_argument(
        "--data",
        required=True,
        help="a folder of <table>.parquet, or a collected warehouse",
    )
    query_parser.add_argument(
        "--warehouse",
        help="where a load or a stream keeps its tables and goes on the next time",
    )
    subparsers.add_parser("list", help="Show the ready-made queries.").set_defaults(
        command=None
    )
    return parser
