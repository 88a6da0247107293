"""Command-line interface to list and run queries, load CSV files and query the warehouse with SQL."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

import marketloom
from marketloom.catalog import get_all_queries
from marketloom.ingest.bulk import load_exports
from marketloom.ingest.landing import read_landing_folder
from marketloom.plans import end_to_end
from marketloom.plans.views import define_views
from marketloom.quality.tables import load_audit
from marketloom.session import build_session
from marketloom.sources.csv_files import export_csv
from marketloom.sources.tables import RawTables
from marketloom.warehouse.build import Warehouse

Action = Callable[[SparkSession, argparse.Namespace], DataFrame]

# Options of ``run`` that only some queries accept, keyed by parameter name.
_QUERY_OPTIONS = {
    "output_dir": "where a job that writes puts its tables",
    "month": "the only month to refresh, as yyyy-MM",
    "warehouse_dir": "a warehouse that is already built, to report from",
    "schema": "the catalog schema in which the warehouse is built or from which it is read",
}


def main(argv: Sequence[str] | None = None) -> None:
    parser = _build_parser()
    args = parser.parse_args(argv)
    if args.command == "list":
        print(
            "\n".join(
                f"{name:34}{query.__doc__.splitlines()[0]}"
                for name, query in get_all_queries().items()
            )
        )
        return
    if args.command == "run":
        parameters = inspect.signature(get_all_queries()[args.name]).parameters
        for option in _get_query_options(args).keys() - parameters.keys():
            parser.error(f"{args.name} takes no {_to_cli_flag(option)}")

    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("marketloom").setLevel(logging.INFO)
    result = args.action(build_session(args.master), args)
    if args.export_dir:
        result = export_csv(result, args.export_dir, args.name)
    result.show(args.show, truncate=False)


def _run_query(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Run one query on a directory of Parquet tables."""
    return get_all_queries()[args.name](
        spark, args.data_dir, **_get_query_options(args)
    )


def _run_bulk_load(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Bulk-load one CSV export per raw table, failing on a malformed record or key violation."""
    return load_audit(load_exports(spark, args.csv_dir, args.output_dir))


def _run_end_to_end(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Run the full pipeline from landed CSV files to exported reports, quarantining invalid records."""
    return end_to_end.run(read_landing_folder(spark, args.landing_dir), args.output_dir)


def _run_sql(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Run Spark SQL on a stored warehouse and its views."""
    define_views(Warehouse(spark, args.warehouse_dir, args.schema))
    if args.data_dir:
        for name, table in RawTables(spark, args.data_dir).exports().items():
            table.createOrReplaceTempView(name)
    return spark.sql(args.statement)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="marketloom", description=marketloom.__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="List the queries and what each is for.")

    def add_command(name: str, action: Action) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=action.__doc__, description=action.__doc__
        )
        subparser.set_defaults(action=action, name=name)
        subparser.add_argument(
            "--master", help="the Spark master, unless spark-submit sets it"
        )
        subparser.add_argument(
            "--show",
            type=int,
            default=30,
            metavar="ROWS",
            help="rows to print (default: 30)",
        )
        subparser.add_argument(
            "--export-dir", help="also export the whole result as CSV to this folder"
        )
        return subparser

    run_parser = add_command("run", _run_query)
    run_parser.add_argument(
        "name",
        choices=list(get_all_queries()),
        metavar="QUERY",
        help="a name from the list command",
    )
    run_parser.add_argument(
        "--data-dir",
        required=True,
        help="holds the input tables, each as <table>.parquet",
    )
    for option, help_text in _QUERY_OPTIONS.items():
        run_parser.add_argument(_to_cli_flag(option), help=help_text)

    load_parser = add_command("load", _run_bulk_load)
    load_parser.add_argument(
        "--csv-dir", required=True, help="holds the nine exports, each as <table>.csv"
    )
    load_parser.add_argument(
        "--output-dir", required=True, help="where to put the raw tables"
    )

    e2e_parser = add_command("end-to-end", _run_end_to_end)
    e2e_parser.add_argument(
        "--landing-dir", required=True, help="holds the files as <table>/*.csv"
    )
    e2e_parser.add_argument(
        "--output-dir",
        required=True,
        help="where to put raw tables, warehouse and reports",
    )

    sql_parser = add_command("sql", _run_sql)
    sql_parser.add_argument("statement")
    warehouse_group = sql_parser.add_mutually_exclusive_group(required=True)
    warehouse_group.add_argument(
        "--warehouse-dir", help="the output folder of build_warehouse"
    )
    warehouse_group.add_argument(
        "--schema", help="the catalog schema that build_warehouse was given"
    )
    sql_parser.add_argument(
        "--data-dir", help="also offer the raw tables in this folder"
    )
    return parser


def _get_query_options(args: argparse.Namespace) -> dict[str, str]:
    return {
        option: value for option in _QUERY_OPTIONS if (value := getattr(args, option))
    }


def _to_cli_flag(option: str) -> str:
    return "--" + option.replace("_", "-")
