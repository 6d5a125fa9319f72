"""Command-line interface with one subcommand per job, for scheduled or manual runs.

The exit status is 0 on success, 1 if the job could not run, and 3 if it ran but a delivery was rejected, a
column check failed, a replica differs or superseded files may still contain erased customers.
"""

from __future__ import annotations

import argparse
import inspect
import json
import sys
from collections.abc import Callable, Sequence
from dataclasses import asdict
from datetime import date, datetime
from pathlib import Path

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from tillhouse.errors import TillhouseError
from tillhouse.functions.dates import DateRange, as_day
from tillhouse.operators.batches import delivery_dates
from tillhouse.plans.backfill import backfill
from tillhouse.plans.backup import back_up_deliveries, restore_facts
from tillhouse.plans.daily_etl import run_daily_etl
from tillhouse.plans.dimensions import apply_address_changes
from tillhouse.plans.erasure import erase_deleted_customers, superseded_paths
from tillhouse.plans.outputs import Outputs, RunReport
from tillhouse.plans.publish import publish_deliveries
from tillhouse.plans.resumable_load import resume_loads
from tillhouse.plans.strict_load import LOADED, load_day_strict
from tillhouse.plans.withdrawal import roll_back_delivery
from tillhouse.quality.replicas import reconcile_replica
from tillhouse.queries.directory import all_queries
from tillhouse.reports.adhoc import run_sql
from tillhouse.reports.charts import chart_figures
from tillhouse.reports.dashboard import build_dashboard
from tillhouse.reports.export import export_dashboard
from tillhouse.runtime import new_temp_path
from tillhouse.session import build_session
from tillhouse.sources.tables import Tables
from tillhouse.storage.csv_files import write_csv
from tillhouse.storage.relational import RelationalWarehouse
from tillhouse.streaming.wiring import STREAM_JOBS, Wiring

OK, COULD_NOT_RUN, BAD_DATA = 0, 1, 3

Arguments = argparse.Namespace
Command = Callable[[SparkSession, Arguments], int | None]


def init(spark: SparkSession, args: Arguments) -> None:
    """Create an empty warehouse, or initialize one from existing tables."""
    warehouse = _create_outputs(spark, args).warehouse
    if args.stored:
        warehouse.adopt(Tables(spark, args.stored))
    else:
        warehouse.create()


def daily(spark: SparkSession, args: Arguments) -> int:
    """Ingest one delivery's files into the lake and the warehouse."""
    options = {
        "json_lines": args.json_lines,
        "database": args.database
        and _create_relational_warehouse(spark, args.database, args),
    }
    return _report_run(
        run_daily_etl(
            args.catalog,
            args.log,
            _create_outputs(spark, args),
            args.run_time,
            **options,
        )
    )


def load_strict(spark: SparkSession, args: Arguments) -> int:
    """Load one date's delivery in full, or reject the entire delivery."""
    outcome = load_day_strict(
        Tables(spark, args.tables).deliveries(),
        _create_outputs(spark, args).warehouse,
        args.date,
    )
    print(outcome)
    return OK if outcome == LOADED else BAD_DATA


def catch_up(spark: SparkSession, args: Arguments) -> int:
    """Backfill a range of deliveries in one run, quarantining invalid rows."""
    return _report_run(
        backfill(
            Tables(spark, args.tables).deliveries(),
            _create_outputs(spark, args),
            args.first,
            args.last,
        )
    )


def resume(spark: SparkSession, args: Arguments) -> None:
    """Sequentially load the deliveries not yet recorded in the ledger."""
    resume_loads(
        Tables(spark, args.tables).deliveries(), _create_outputs(spark, args).warehouse
    )


def withdraw(spark: SparkSession, args: Arguments) -> None:
    """Roll back one date's delivery from the warehouse and list the affected rows."""
    deliveries = Tables(spark, args.tables).deliveries()
    _output_result(
        roll_back_delivery(
            deliveries, _create_outputs(spark, args).warehouse, args.date
        ),
        args.csv,
    )


def addresses(spark: SparkSession, args: Arguments) -> None:
    """Apply address changes to the customer dimension."""
    outputs = _create_outputs(spark, args)
    changes = Tables(spark, args.tables).address_changes()
    counts = apply_address_changes(
        changes, outputs.warehouse.customers, outputs.quarantine
    )
    outputs.warehouse.release()
    print(json.dumps(asdict(counts)))


def erase(spark: SparkSession, args: Arguments) -> int:
    """Erase soft-deleted customers from the warehouse and the lake. Superseded files are left for a retention job."""
    outputs = _create_outputs(spark, args)
    _output_result(erase_deleted_customers(outputs.warehouse, outputs.lake), args.csv)
    if paths_to_expire := superseded_paths(outputs.warehouse, outputs.lake):
        print(
            f"tillhouse: to finish, expire the {len(paths_to_expire)} paths that `unused --keep 1` lists",
            file=sys.stderr,
        )
    return BAD_DATA if paths_to_expire else OK


def check(spark: SparkSession, args: Arguments) -> int:
    """Run the warehouse's column checks and record the results."""
    return _report_run(
        RunReport({}, _create_outputs(spark, args).check_warehouse(args.date))
    )


def reconcile(spark: SparkSession, args: Arguments) -> int:
    """Reconcile a replica against the warehouse, and write the discrepancies and a repaired replica."""
    source = _create_outputs(spark, args).warehouse.snapshot()
    replica = Tables(spark, args.replica).replica()
    return (
        OK
        if reconcile_replica(source, replica, args.to, args.since).isEmpty()
        else BAD_DATA
    )


def compact(spark: SparkSession, args: Arguments) -> None:
    """Rewrite the warehouse tables to compact the small files appended by loads."""
    warehouse = _create_outputs(spark, args).warehouse
    for table in warehouse.tables:
        table.rewrite()
    warehouse.release()


def unused(spark: SparkSession, args: Arguments) -> None:
    """List the warehouse and lake paths that a retention job may expire. Nothing is deleted."""
    outputs = _create_outputs(spark, args)
    for path in (
        *outputs.warehouse.unused_folders(args.keep),
        *outputs.lake.superseded_paths(),
    ):
        print(path)


def back_up(spark: SparkSession, args: Arguments) -> None:
    """Snapshot a range of deliveries in the lake."""
    deliveries = Tables(spark, args.tables).deliveries()
    back_up_deliveries(
        deliveries,
        _create_outputs(spark, args).lake,
        delivery_dates(deliveries, args.first, args.last),
    )


def restore(spark: SparkSession, args: Arguments) -> None:
    """Rebuild the fact table as of a date using only the lake. Rows that a load would reject are quarantined."""
    outputs = _create_outputs(spark, args)
    restore_facts(outputs.lake, args.date, args.to, outputs.quarantine)


def publish(spark: SparkSession, args: Arguments) -> None:
    """Upsert a range of deliveries into a relational database."""
    deliveries = Tables(spark, args.tables).deliveries()
    publish_deliveries(
        deliveries,
        _create_relational_warehouse(spark, args.url, args),
        delivery_dates(deliveries, args.first, args.last),
    )


def reports(spark: SparkSession, args: Arguments) -> None:
    """Compute the four dashboard reports and the data for their box plot and pie chart."""
    dashboard = build_dashboard(
        _create_outputs(spark, args).warehouse.snapshot(), _get_date_range(args)
    )
    for name, report in (dashboard | chart_figures(dashboard)).items():
        print(name)
        _output_result(report, args.csv and f"{args.csv}/{name}")


def export(spark: SparkSession, args: Arguments) -> None:
    """Write the four dashboard reports to one CSV file."""
    export_dashboard(
        _create_outputs(spark, args).warehouse.snapshot(),
        args.to,
        _get_date_range(args),
    )


def sql(spark: SparkSession, args: Arguments) -> None:
    """Run SQL over dim_products, dim_customers and fact_sales."""
    _output_result(
        run_sql(
            _create_outputs(spark, args).warehouse.snapshot(),
            args.statement,
            dict(args.bind),
        ),
        args.csv,
    )


def stream(spark: SparkSession, args: Arguments) -> None:
    """Run a streaming job over landing folders until it has caught up, or indefinitely with --every."""
    job, streams = STREAM_JOBS[args.job](
        Wiring(Tables(spark, args.tables), args.landing, args.state)
    )
    if args.every:
        job.start(*streams, every=args.every).awaitTermination()
    else:
        job.catch_up(*streams)
        _output_result(job.result(), args.csv)


def query(spark: SparkSession, args: Arguments) -> None:
    """Run one of the predefined queries over a folder of tables."""
    query_fn, options = all_queries()[args.name], {}
    if "output_root" in inspect.signature(query_fn).parameters:
        options["output_root"] = args.out or new_temp_path(spark, args.name)
        print(f"tillhouse: writing to {options['output_root']}", file=sys.stderr)
    _output_result(query_fn(spark, args.tables, **options), args.csv)


_OPTIONS = {
    "--root": {
        "required": True,
        "help": "folder of the warehouse, quarantine and check results",
    },
    "--lake": {"help": "folder of the lake, if not ROOT/lake"},
    "--tables": {
        "required": True,
        "help": "folder of input tables, each named <table>.parquet",
    },
    "--stored": {
        "help": "folder of existing warehouse tables, each named <table>.parquet"
    },
    "--catalog": {"required": True, "help": "folder of catalog CSV files"},
    "--log": {"required": True, "help": "folder of transaction JSON files"},
    "--json-lines": {
        "action": "store_true",
        "help": "the log has one object per line instead of one array per file",
    },
    "--run-time": {
        "required": True,
        "type": datetime.fromisoformat,
        "help": "ISO date or time of the run",
    },
    "--date": {"required": True, "type": date.fromisoformat, "help": "ISO date"},
    "--first": {
        "type": date.fromisoformat,
        "default": date.min,
        "help": "first delivery date",
    },
    "--last": {
        "type": date.fromisoformat,
        "default": date.max,
        "help": "last delivery date",
    },
    "--start": {"type": as_day, "help": "first day of the range"},
    "--end": {
        "type": as_day,
        "help": "the range ends at the midnight that starts this day",
    },
    "--include-end-day": {"action": "store_true", "help": "cover all of the end day"},
    "--keep": {"type": int, "default": 2, "help": "releases that must stay readable"},
    "--to": {"required": True, "help": "path to create"},
    "--csv": {
        "help": "new folder for the whole result, instead of showing its first rows"
    },
    "--url": {"required": True, "help": "JDBC address"},
    "--database": {"help": "JDBC address of a database that receives the delivery too"},
    "--replica": {
        "required": True,
        "help": "folder of the copied tables, each named <table>.parquet",
    },
    "--since": {
        "type": date.fromisoformat,
        "help": "first day of the sales that the replica keeps",
    },
    "--out": {"help": "folder for the tables, files and models that the query writes"},
    "--properties": {
        "type": Path,
        "help": "JSON file of connection properties, such as user and password",
    },
    "--bind": {
        "nargs": 2,
        "action": "append",
        "default": [],
        "metavar": ("NAME", "VALUE"),
        "help": "value of :NAME",
    },
    "--landing": {
        "required": True,
        "help": "folder where new files appear, in one subfolder per table",
    },
    "--state": {
        "required": True,
        "help": "the job's own folder, for its checkpoint and tables",
    },
    "--every": {"help": "interval between increments, such as '1 minute'"},
    "job": {
        "choices": list(STREAM_JOBS),
        "metavar": "job",
        "help": "one of %(choices)s",
    },
    "statement": {"help": "SQL text"},
    "name": {
        "choices": list(all_queries()),
        "metavar": "name",
        "help": "one of the queries below",
    },
}

_DATE_RANGE_OPTIONS = ("--start", "--end", "--include-end-day")
_COMMANDS: dict[Command, Sequence[str]] = {
    init: ("--root", "--stored"),
    daily: (
        "--catalog",
        "--log",
        "--json-lines",
        "--root",
        "--lake",
        "--run-time",
        "--database",
        "--properties",
    ),
    load_strict: ("--tables", "--root", "--date"),
    catch_up: ("--tables", "--root", "--first", "--last"),
    resume: ("--tables", "--root"),
    withdraw: ("--tables", "--root", "--date", "--csv"),
    addresses: ("--tables", "--root"),
    erase: ("--root", "--lake", "--csv"),
    check: ("--root", "--date"),
    reconcile: ("--root", "--replica", "--since", "--to"),
    compact: ("--root",),
    unused: ("--root", "--lake", "--keep"),
    back_up: ("--tables", "--root", "--lake", "--first", "--last"),
    restore: ("--root", "--lake", "--date", "--to"),
    publish: ("--tables", "--url", "--properties", "--first", "--last"),
    reports: ("--root", *_DATE_RANGE_OPTIONS, "--csv"),
    export: ("--root", *_DATE_RANGE_OPTIONS, "--to"),
    sql: ("statement", "--root", "--bind", "--csv"),
    stream: ("job", "--landing", "--tables", "--state", "--every", "--csv"),
    query: ("name", "--tables", "--out", "--csv"),
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    args = _build_parser().parse_args(argv)
    try:
        return (
            args.command(SparkSession.getActiveSession() or build_session(), args) or OK
        )
    except (TillhouseError, FileExistsError, AnalysisException) as error:
        # Print only the first line, since Spark appends the full query plan to analysis errors.
        print(f"tillhouse: {str(error).strip().splitlines()[0]}", file=sys.stderr)
        return COULD_NOT_RUN


def _build_parser() -> argparse.ArgumentParser:
    formatter_class = argparse.RawDescriptionHelpFormatter
    parser = argparse.ArgumentParser(
        prog="tillhouse", description=__doc__, formatter_class=formatter_class
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for command, options in _COMMANDS.items():
        name, summary = command.__name__.replace("_", "-"), command.__doc__
        subparser = subparsers.add_parser(
            name, help=summary, description=summary, formatter_class=formatter_class
        )
        subparser.set_defaults(command=command, lake=None)
        for option in options:
            subparser.add_argument(option, **_OPTIONS[option])
        if command is query:
            subparser.epilog = "\n".join(
                f"{name}: {inspect.getdoc(query_fn)}"
                for name, query_fn in all_queries().items()
            )
    return parser


def _create_outputs(spark: SparkSession, args: Arguments) -> Outputs:
    return Outputs.under(spark, args.root, args.lake)


def _create_relational_warehouse(
    spark: SparkSession, url: str, args: Arguments
) -> RelationalWarehouse:
    return RelationalWarehouse(
        spark,
        url,
        json.loads(args.properties.read_text("utf-8")) if args.properties else {},
    )


def _get_date_range(args: Arguments) -> DateRange:
    return DateRange(args.start, args.end, args.include_end_day)


def _report_run(report: RunReport) -> int:
    print(json.dumps(asdict(report), indent=2))
    return BAD_DATA if report.failed_checks else OK


def _output_result(result: DataFrame, csv_folder: str | None) -> None:
    if not csv_folder:
        result.show(truncate=False)
        return
    csv_exprs = (
        f"to_json(`{name}`) AS `{name}`" if "<" in dtype else f"`{name}`"
        for name, dtype in result.dtypes
    )
    write_csv(result.selectExpr(*csv_exprs), csv_folder)
