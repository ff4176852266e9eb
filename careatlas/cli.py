"""Command-line interface: one subcommand per pipeline, plus ``run`` for any registered job."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from careatlas.jobs import JOBS, run_job
from careatlas.plans.intake.archiving import archive_delivery
from careatlas.plans.warehouse.areas import read_lookup
from careatlas.plans.warehouse.catalog import Warehouse
from careatlas.plans.warehouse.flows import (
    rebuild_fact,
    refresh_warehouse,
    reload_release,
)
from careatlas.plans.warehouse.ingest import Delivery, ingest
from careatlas.plans.warehouse.load import load_releases
from careatlas.plans.warehouse.panel import read_figures
from careatlas.plans.warehouse.publishing import publish_fact
from careatlas.plans.warehouse.views import create_views
from careatlas.session import session_builder
from careatlas.sources.delivery import read_release_list, read_variable_list
from careatlas.sources.files import exists, join_path
from careatlas.sources.scratch import temporary_steps
from careatlas.sources.tables import (
    read_raw_tables,
    read_table,
    list_table_names,
    table_path,
)
from careatlas.sources.upserts import UpsertTable
from careatlas.sources.versions import PublishedTable
from careatlas.streaming.alerts import monitor_shortages
from careatlas.streaming.inbox import Inbox
from careatlas.streaming.releases import upsert_county_rows, append_to_fact
from careatlas.streaming.revisions import monitor_daily_volume, track_current_figures
from careatlas.vocabulary import MEASURE_VARIABLES

Command = Callable[[SparkSession, argparse.Namespace], DataFrame | None]

STREAMS = (
    "county-rows",
    "fact",
    "current-figures",
    "daily-revisions",
    "shortage-alerts",
)

OPTIONS = {
    "job": {
        "choices": JOBS,
        "metavar": "JOB",
        "help": "a name that the jobs command lists",
    },
    "stream": {"choices": STREAMS},
    "labels": {
        "nargs": "+",
        "metavar": "LABEL",
        "help": "a release, such as 2023-2024",
    },
    "--releases": {
        "required": True,
        "help": "JSON file that lists the releases and their files",
    },
    "--input": {"required": True, "help": "folder that holds the delivered CSV files"},
    "--variables": {
        "help": "JSON file of the variables to extract instead of the standard ones"
    },
    "--multi-line": {
        "action": "store_true",
        "help": "allow line breaks inside quoted cells",
    },
    "--landing": {"required": True, "help": "folder of the landed releases"},
    "--publish": {"help": "second folder that gets a copy of each landed release"},
    "--warehouse": {"required": True, "help": "folder of the raw tables"},
    "--schema": {
        "required": True,
        "help": "name of the schema in the session's catalog",
    },
    "--run-id": {"required": True, "help": "name of the run; give it again to resume"},
    "--data": {"required": True, "help": "folder of the input tables"},
    "--output": {"required": True, "help": "folder for the tables that are written"},
    "--inbox": {"required": True, "help": "folder in which Parquet files arrive"},
    "--files-per-batch": {"type": int, "help": "most files to take in at once"},
    "--poll": {
        "help": "keep running and look for files this often, such as '5 minutes'"
    },
    "query": {"help": "Spark SQL over the tables and the view staged_releases"},
    "--tables": {"required": True, "nargs": "+", "help": "folders of tables"},
}
DELIVERY = ("--releases", "--input", "--variables", "--multi-line")
DIRECTORY_OPTIONS = ("--data", "--output")


def main(argv: Sequence[str] | None = None) -> None:
    """Run a subcommand and show the first rows of its result, if any."""
    args = _build_parser().parse_args(argv)
    if args.command is None:
        for name, job in JOBS.items():
            print(f"{name}: {_get_docstring_summary(job)}")
        return
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("careatlas").setLevel(logging.INFO)
    spark = session_builder().getOrCreate()
    with temporary_steps(spark):
        result_df = args.command(spark, args)
        if result_df is not None:
            result_df.show()


def _build_parser() -> argparse.ArgumentParser:
    commands: dict[str, tuple[Command, Sequence[str]]] = {
        "ingest": (_ingest, [*DELIVERY, "--landing", "--publish"]),
        "load": (_load, ["labels", "--landing", "--warehouse"]),
        "refresh": (_refresh, [*DELIVERY, "--landing", "--warehouse", "--run-id"]),
        "rebuild": (_rebuild, [*DELIVERY, *DIRECTORY_OPTIONS]),
        "reload": (_reload, ["labels", *DELIVERY, *DIRECTORY_OPTIONS]),
        "publish": (_publish, DIRECTORY_OPTIONS),
        "register": (_register, ["--schema", "--data", "--warehouse"]),
        "superseded": (_superseded, ["--tables"]),
        "archive": (_archive, ["--releases", "--input", "--output"]),
        "run": (_run, ["job", *DIRECTORY_OPTIONS]),
        "follow": (
            _follow,
            ["stream", "--inbox", *DIRECTORY_OPTIONS, "--files-per-batch", "--poll"],
        ),
        "sql": (_sql, ["query", "--tables"]),
    }
    parser = argparse.ArgumentParser(prog="careatlas")
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    jobs_parser = subparsers.add_parser(
        "jobs", help="List the jobs that run can start."
    )
    jobs_parser.set_defaults(command=None)
    for name, (command, options) in commands.items():
        subparser = subparsers.add_parser(name, help=_get_docstring_summary(command))
        subparser.set_defaults(command=command)
        for option in options:
            subparser.add_argument(option, **OPTIONS[option])
    return parser


def _get_docstring_summary(func: Callable) -> str:
    return inspect.getdoc(func).splitlines()[0]


def _build_delivery(spark: SparkSession, args: argparse.Namespace) -> Delivery:
    releases = read_release_list(spark, args.releases)
    # Some files may be missing. If all are, the path is wrong: fail rather than empty the tables.
    paths = [
        join_path(args.input, path)
        for release in releases
        for path in release.files.values()
    ]
    if not any(exists(spark, path) for path in paths):
        raise FileNotFoundError(f"{args.input} holds none of the listed files")
    variables = (
        read_variable_list(spark, args.variables)
        if args.variables
        else MEASURE_VARIABLES
    )
    return Delivery(args.input, releases, variables, args.multi_line)


def _ingest(spark: SparkSession, args: argparse.Namespace) -> None:
    """Ingest each release's CSV files into one Parquet table in the landing zone."""
    ingest(spark, _build_delivery(spark, args), args.landing, args.publish)


def _load(spark: SparkSession, args: argparse.Namespace) -> None:
    """Overwrite the raw tables of the given releases from the landing zone."""
    load_releases(spark, args.labels, args.landing, args.warehouse)


def _refresh(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Ingest and load all releases in a resumable run."""
    delivery = _build_delivery(spark, args)
    return refresh_warehouse(spark, delivery, args.landing, args.warehouse, args.run_id)


def _rebuild(spark: SparkSession, args: argparse.Namespace) -> None:
    """Rebuild the fact table directly from the CSV files."""
    rebuild_fact(
        spark, _build_delivery(spark, args), read_lookup(spark, args.data), args.output
    )


def _reload(spark: SparkSession, args: argparse.Namespace) -> None:
    """Overwrite the given releases in the fact table from their CSV files."""
    delivery = _build_delivery(spark, args)
    lookup_df = read_lookup(spark, args.data)
    for label in args.labels:
        reload_release(spark, delivery, label, lookup_df, args.output)


def _publish(spark: SparkSession, args: argparse.Namespace) -> None:
    """Validate the raw tables and atomically publish the fact table built from them."""
    raw_tables = list(read_raw_tables(spark, args.data).values())
    status, reason = publish_fact(
        raw_tables, read_lookup(spark, args.data), args.output
    )
    if status != "published":
        raise SystemExit(f"{status}: {reason}")


def _register(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Register the raw tables, lookup table, staging view and fact table in the catalog."""
    warehouse = Warehouse(spark, args.schema, args.warehouse)
    warehouse.register(read_raw_tables(spark, args.data), read_lookup(spark, args.data))
    return warehouse.inventory()


def _superseded(spark: SparkSession, args: argparse.Namespace) -> None:
    """List the directories of superseded table versions that are eligible for cleanup."""
    for tables_dir in args.tables:
        names = list_table_names(spark, tables_dir)
        published_tables = [
            PublishedTable(spark, table_path(tables_dir, name)) for name in names
        ]
        for table in (
            *published_tables,
            *UpsertTable.all_in(spark, tables_dir).values(),
        ):
            for path in table.superseded():
                print(path)


def _archive(spark: SparkSession, args: argparse.Namespace) -> None:
    """Archive the CSV files into the two tables used by the file audits."""
    archive_delivery(
        spark, read_release_list(spark, args.releases), args.input, args.output
    )


def _run(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Run a job on a directory of tables and write its result."""
    return run_job(spark, args.job, args.data, args.output)


def _follow(spark: SparkSession, args: argparse.Namespace) -> DataFrame | None:
    """Incrementally update a table from new files in the inbox directory."""
    inbox = Inbox(args.inbox, args.files_per_batch, args.poll)
    match args.stream:
        case "county-rows":
            files_df = read_table(spark, args.data, "release_files")
            return upsert_county_rows(spark, files_df, inbox, args.output)
        case "fact":
            schemas = {
                name: df.schema
                for name, df in read_raw_tables(spark, args.inbox).items()
            }
            return append_to_fact(
                spark, inbox, schemas, read_lookup(spark, args.data), args.output
            )
        case "current-figures":
            return track_current_figures(spark, inbox, args.output)
        case "daily-revisions":
            return monitor_daily_volume(spark, inbox, args.output)
        case _:
            return monitor_shortages(
                spark, read_figures(spark, args.data), inbox, args.output
            )


def _sql(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Run a Spark SQL query against the stored tables."""
    for tables_dir in args.tables:
        create_views(spark, tables_dir)
    return spark.sql(args.query)
