"""The command line. Any error ends it with a traceback and a non-zero exit status."""

from __future__ import annotations

import argparse
import inspect
import json
import logging
import os
from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import date
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from salescube.changes.ledger import SALES_TABLE
from salescube.jobs import JOBS
from salescube.plans.dimensions import DIMENSIONS
from salescube.plans.star import REPORT_GROUPINGS, REPORTS
from salescube.quality.reconciliation import reconcile_warehouse
from salescube.reports.standard import write_reports
from salescube.runtime.scratch import write_table
from salescube.runtime.session import build_session
from salescube.sources.jdbc import Database
from salescube.sources.landing import extract_query, extract_tables
from salescube.sources.normalised import NORMALISED_TABLES, open_normalised
from salescube.sources.provisioning import provision_tables
from salescube.sources.schemas import DATABASE_TABLES, LOGINS, SALE_FEED, SALE_RECORDS
from salescube.sources.snapshots import open_snapshot
from salescube.sources.source import Source, open_source
from salescube.streaming import feed, totals, trips
from salescube.streaming.batches import read_file_stream
from salescube.tables import Table
from salescube.warehouse.catalog import register_star
from salescube.warehouse.export import deliver_warehouse
from salescube.warehouse.load import empty_warehouse, refresh_warehouse
from salescube.warehouse.reading import labelled_cuboid, open_warehouse, table_sizes

Command = Callable[[SparkSession, argparse.Namespace], DataFrame | None]

_STREAMS = ("feed", "corrections", "cube", "windows", "channels", "trips")


def main(
    arguments: Sequence[str] | None = None, spark: SparkSession | None = None
) -> None:
    options = _build_parser().parse_args(arguments)
    logging.basicConfig(format="%(name)s: %(message)s")
    logging.getLogger("salescube").setLevel(logging.INFO)
    result = options.command(spark or build_session(options.master), options)
    if result is None:
        return
    if options.output:
        write_table(result, options.output)
    else:
        result.show(options.show, truncate=False)


def provision(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Recreate the source tables in the catalog and load them from text files."""
    return provision_tables(
        spark, options.text, options.database, options.target, _get_tables(options)
    )


def extract(spark: SparkSession, options: argparse.Namespace) -> None:
    """Land the tables, or a statement's result, of the database at SALESCUBE_SOURCE_URL."""
    database = _get_database("source", options)
    if options.statement:
        extract_query(
            spark, options.statement, database, options.split_by, options.target
        )
    else:
        extract_tables(spark, database, _get_tables(options), options.target)


def refresh(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Load, check and publish the warehouse; by default with all 256 groupings."""
    groupings = [
        *(REPORT_GROUPINGS if options.reports else ()),
        *options.grouping,
    ] or None
    settings = {
        name: getattr(options, name)
        for name in ("resume", "instalments", "keep_keys", "database")
    }
    return refresh_warehouse(
        spark, _load_source(spark, options), options.target, groupings, **settings
    )


def reset(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Replace the warehouse's nine tables with empty ones."""
    return table_sizes(empty_warehouse(spark, options.target))


def report(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Write one or all of the six reports from the published warehouse."""
    return write_reports(
        open_warehouse(spark, options.target), options.folder, options.name or REPORTS
    )


def cuboid(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Read any stored grouping, with labels."""
    return labelled_cuboid(open_warehouse(spark, options.target), options.dimensions)


def sql(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Run Spark SQL over the published tables of a target."""
    tables = open_snapshot(spark, options.target)
    tables.register_views()
    for table in (SALES_TABLE, trips.TRIPS, totals.OFFLINE_MONTHS):
        if table.name in tables:
            table.read(tables).createOrReplaceTempView(table.name)
    return spark.sql(options.statement)


def register(spark: SparkSession, options: argparse.Namespace) -> None:
    """Show the published warehouse in a database of this session's catalog."""
    register_star(open_warehouse(spark, options.target), options.database)


def reconcile(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Reconcile the published warehouse with the source's sales."""
    return reconcile_warehouse(
        open_warehouse(spark, options.target), _load_source(spark, options)
    )


def export(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Deliver the published warehouse to the database at SALESCUBE_WAREHOUSE_URL."""
    return deliver_warehouse(
        open_warehouse(spark, options.target), _get_database("warehouse", options)
    )


def unused(spark: SparkSession, options: argparse.Namespace) -> None:
    """Print the data folders that the newest version of a target does not read."""
    for folder in open_snapshot(spark, options.target).unused_folders():
        print(folder)


def stream(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Apply the Parquet files that arrive in ARRIVALS/<table> to the tables at the target."""

    def arriving(table: Table) -> DataFrame:
        return read_file_stream(
            spark, table, f"{options.arrivals}/{table.name}", options.files_per_batch
        )

    source = _load_source(spark, options)
    sink = {"target": options.target, "every": options.every}
    match options.name:
        case "feed":
            return feed.load_feed(arriving(SALE_FEED), **sink)
        case "corrections":
            return feed.apply_corrections(
                arriving(SALE_FEED), source["sale_records"], **sink
            )
        case "cube":
            return totals.maintain_cube(arriving(SALE_RECORDS), source, **sink)
        case "windows":
            return totals.maintain_category_windows(
                arriving(SALE_RECORDS), source, **sink
            )
        case "channels":
            return totals.maintain_channel_totals(
                arriving(SALE_RECORDS), arriving(LOGINS), **sink
            )
        case _:
            return trips.maintain_trips(arriving(SALE_RECORDS), **sink)


def run(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Run a job on the source; 'run --help' lists them."""
    job = JOBS[options.job]
    parameters = inspect.signature(job).parameters
    settings = {}
    for setting in options.set:
        name, _, text = setting.partition("=")
        if name not in list(parameters)[2:]:
            raise SystemExit(
                f"{options.job} has no setting {name}; it has {list(parameters)[2:]}"
            )
        settings[name] = _parse_setting(text, parameters[name].default)
    return job(spark, _load_source(spark, options), **settings)


def _parse_setting(text: str, default: object) -> object:
    if isinstance(default, date):
        return date.fromisoformat(text)
    try:
        return json.loads(text)
    except ValueError:
        return text


def _load_source(spark: SparkSession, options: argparse.Namespace) -> Source:
    return (open_normalised if options.normalised else open_source)(
        spark, options.source, verify=True
    )


def _get_database(role: str, options: argparse.Namespace) -> Database:
    names = json.loads(options.names.read_text()) if options.names else {}
    return replace(Database.from_environment(role), names=names)


def _get_tables(options: argparse.Namespace) -> Sequence[Table]:
    return list(NORMALISED_TABLES.values()) if options.normalised else DATABASE_TABLES


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="salescube", description="A retail sales warehouse on Spark."
    )
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def add(command: Command, *folders: str) -> argparse.ArgumentParser:
        sub = commands.add_parser(
            command.__name__, help=command.__doc__, description=command.__doc__
        )
        sub.set_defaults(command=command)
        for folder in folders:
            variable = f"SALESCUBE_{folder.upper()}"
            default = os.environ.get(variable)
            sub.add_argument(
                f"--{folder}",
                default=default,
                required=not default,
                help=f"folder; or set {variable}",
            )
        if command in (provision, extract) or "source" in folders:
            sub.add_argument(
                "--normalised",
                action="store_true",
                help="the source has the nineteen-table layout",
            )
        if command in (extract, export):
            sub.add_argument(
                "--names",
                type=Path,
                help="JSON file with the database's own table and column names",
            )
        sub.add_argument(
            "--master", help="Spark master; by default the one given to spark-submit"
        )
        sub.add_argument(
            "--output",
            help="write the result to this Parquet folder instead of showing it",
        )
        sub.add_argument(
            "--show",
            type=int,
            default=30,
            metavar="ROWS",
            help="rows of the result to show",
        )
        return sub

    sub = add(provision, "target")
    sub.add_argument("text", help="folder with one folder of text files per table")
    sub.add_argument(
        "--database", default="retail", help="catalog database that gets the tables"
    )

    sub = add(extract, "target")
    sub.add_argument("--statement", help="SQL for the database to evaluate")
    sub.add_argument(
        "--split-by",
        metavar="[TABLE.]COLUMN",
        help="integer column that splits the statement's result",
    )

    sub = add(refresh, "source", "target")
    sub.add_argument(
        "--reports",
        action="store_true",
        help="load the reports' groupings and the grand total",
    )
    sub.add_argument(
        "--grouping",
        action="append",
        nargs="*",
        default=[],
        metavar="DIMENSION",
        help="load a grouping",
    )
    sub.add_argument(
        "--resume", action="store_true", help="carry on from a stopped load"
    )
    sub.add_argument(
        "--instalments",
        action="store_true",
        help="write the cube in parts that a resumed load keeps",
    )
    sub.add_argument(
        "--keep-keys",
        action="store_true",
        help="let members keep the keys that they were published with",
    )
    sub.add_argument(
        "--database", help="catalog database that shows this load and all later ones"
    )

    sub = add(report, "target")
    sub.add_argument("folder", help="gets one subfolder per report")
    sub.add_argument(
        "--name", action="append", choices=REPORTS, help="write only this report"
    )

    add(cuboid, "target").add_argument(
        "dimensions", nargs="*", help=f"any of: {', '.join(DIMENSIONS)}"
    )
    add(sql, "target").add_argument("statement")
    add(register, "target").add_argument("database")
    add(reconcile, "source", "target")
    for command in (export, reset, unused):
        add(command, "target")

    sub = add(stream, "source", "target")
    sub.add_argument("name", choices=_STREAMS)
    sub.add_argument("arrivals", help="folder with one subfolder per arriving table")
    sub.add_argument(
        "--every", help="keep running with this trigger interval, such as '1 minute'"
    )
    sub.add_argument("--files-per-batch", type=int)

    sub = add(run, "source")
    sub.formatter_class = argparse.RawDescriptionHelpFormatter
    sub.epilog = "jobs:\n" + "\n".join(
        f"  {name}: {job.__doc__.splitlines()[0]}" for name, job in JOBS.items()
    )
    sub.add_argument("job", choices=JOBS, metavar="JOB")
    sub.add_argument(
        "--set",
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="a parameter, as JSON or text",
    )
    return parser
