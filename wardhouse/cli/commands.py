"""One function per command. Each takes the warehouse and the parsed arguments, and returns False if it failed."""

import argparse
import logging
import os
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame

from wardhouse.cli.reports import REPORTS
from wardhouse.plans import analysis, maintenance
from wardhouse.plans.backfill import reflag_lab_results
from wardhouse.plans.build import build_warehouse, table_row_counts
from wardhouse.plans.extract import MIN_GROUP_SIZE, release_extract
from wardhouse.plans.ingest import INBOX_QUARANTINE, inbox_summary
from wardhouse.plans.nightly import UnfinishedBuild, load_delivery
from wardhouse.plans.publish import quarantine_and_publish
from wardhouse.plans.retention import purge_expired
from wardhouse.plans.scripts import run_script
from wardhouse.quality.ledger import write_ledger
from wardhouse.quality.rules import evaluate_rules
from wardhouse.session import create_session
from wardhouse.sources.csv_files import read_raw_csv
from wardhouse.sources.exports import export_csv
from wardhouse.sources.layouts import UnreadableFiles
from wardhouse.sources.views import register_views
from wardhouse.sources.warehouse import MissingTable, Table, Warehouse
from wardhouse.streaming.inbox import ingest_inbox_files

log = logging.getLogger(__name__)

Arguments = argparse.Namespace

SECRET_ENV_VAR = "WARDHOUSE_SECRET"

_MAX_DISPLAY_ROWS = 100


def _export_or_show(result: DataFrame, args: Arguments) -> None:
    if args.output:
        export_csv(result, args.output)
        print(f"Written to {args.output}")
    else:
        result.show(_MAX_DISPLAY_ROWS, truncate=60)


def build(warehouse: Warehouse, args: Arguments) -> bool:
    """Load a full CSV export, then build and test silver and gold."""
    outcome = build_warehouse(
        args.raw_folder, warehouse, args.as_of, resume=args.resume
    )
    _export_or_show(outcome.table_summary(), args)
    return outcome.succeeded


def load(warehouse: Warehouse, args: Arguments) -> bool:
    """Take one night's CSV files into a built warehouse, then test it."""
    outcome = load_delivery(args.raw_folder, warehouse, args.as_of)
    table_row_counts(warehouse.spark, outcome.load.loaded).show()
    _export_or_show(outcome.quality.to_frame(warehouse.spark), args)
    return outcome.succeeded


def purge(warehouse: Warehouse, args: Arguments) -> bool:
    """Erase the patients last seen before a date, and list the folders that must still be deleted."""
    outcome = purge_expired(warehouse, args.cutoff)
    _export_or_show(outcome.summary, args)
    for folder in outcome.leftovers:
        print(folder)
    return not outcome.leftovers


def extract(warehouse: Warehouse, args: Arguments) -> bool:
    """Release visits and lab results under pseudonyms, which the secret in WARDHOUSE_SECRET decides."""
    if not (secret := os.environ.get(SECRET_ENV_VAR)):
        log.error("Set %s to the secret for the pseudonyms", SECRET_ENV_VAR)
        return False
    released = release_extract(
        warehouse.snapshot(), args.extract_folder, secret, args.least_group
    )
    _export_or_show(released.groupBy("kind").count(), args)
    return True


def publish(warehouse: Warehouse, args: Arguments) -> bool:
    """Rebuild silver and gold without the rows that break a rule, and publish them only if all rules pass."""
    publication = quarantine_and_publish(warehouse.snapshot(), warehouse, args.as_of)
    _export_or_show(publication.summary(), args)
    return publication.quality.passed


def inbox(warehouse: Warehouse, args: Arguments) -> None:
    """Load the booking desks' files that have landed since the last run, and quarantine their damaged lines."""
    ingest_inbox_files(args.landing_folder, warehouse).trigger(
        availableNow=True
    ).start().awaitTermination()
    if INBOX_QUARANTINE in (snapshot := warehouse.snapshot()):
        _export_or_show(inbox_summary(snapshot), args)


def reflag(warehouse: Warehouse, args: Arguments) -> None:
    """Put a CSV file of revised normal ranges in force, and list the results whose flag changes."""
    _export_or_show(
        reflag_lab_results(warehouse, read_raw_csv(warehouse.spark, args.ranges_file)),
        args,
    )


def check(warehouse: Warehouse, args: Arguments) -> bool:
    """Evaluate the quality rules on the stored tables."""
    quality = evaluate_rules(warehouse.snapshot())
    _export_or_show(quality.to_frame(warehouse.spark), args)
    return quality.passed


def ledger(warehouse: Warehouse, args: Arguments) -> None:
    """Store the raw rows that do not reach silver, each with the reason."""
    _export_or_show(write_ledger(warehouse.snapshot(), warehouse), args)


def questions(warehouse: Warehouse, args: Arguments) -> None:
    """Deliver the answers to the four standing business questions as CSV."""
    _export_or_show(
        analysis.answer_business_questions(warehouse, args.reports_folder), args
    )


def analyze(warehouse: Warehouse, args: Arguments) -> None:
    """Deliver the standing analysis as CSV, and show its headline figures."""
    _export_or_show(
        analysis.run_analysis(
            warehouse.spark, warehouse.snapshot(), args.reports_folder
        ),
        args,
    )


def report(warehouse: Warehouse, args: Arguments) -> None:
    """Run one report, audit or prediction."""
    _export_or_show(REPORTS[args.name](warehouse.snapshot()), args)


def sql(warehouse: Warehouse, args: Arguments) -> None:
    """Run a Spark SQL query on tables named like silver.stg_patients."""
    register_views(warehouse)
    _export_or_show(warehouse.spark.sql(args.query), args)


def script(warehouse: Warehouse, args: Arguments) -> bool:
    """Run a file of SQL statements, and deliver each result as CSV."""
    run = run_script(warehouse, args.script_file, args.reports_folder)
    for number, result in run.results.items():
        print(f"Statement {number}")
        result.table().show(_MAX_DISPLAY_ROWS, truncate=60)
    return run.failed is None


def tables(warehouse: Warehouse, args: Arguments) -> None:
    """List the tables with their numbers of rows."""
    _export_or_show(table_row_counts(warehouse.spark, warehouse.snapshot()), args)


def show(warehouse: Warehouse, args: Arguments) -> None:
    """Show or export one table."""
    _export_or_show(warehouse[args.table], args)


def compact(warehouse: Warehouse, args: Arguments) -> None:
    """Rewrite a table that has grown by many small appends."""
    maintenance.compact(warehouse, args.table)


def unused(warehouse: Warehouse, args: Arguments) -> None:
    """List the data folders that no recent version of the warehouse needs. Nothing is deleted."""
    for folder in maintenance.find_unreferenced_folders(warehouse, args.keep_versions):
        print(folder)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="wardhouse", description="A clinic data warehouse on Spark."
    )
    commands = parser.add_subparsers(required=True, metavar="command")

    def command(
        run: Callable, *positionals: str, dated: bool = False
    ) -> argparse.ArgumentParser:
        options = commands.add_parser(
            run.__name__, help=run.__doc__, description=run.__doc__
        )
        options.set_defaults(run=run)
        options.add_argument("warehouse", help="location of the warehouse")
        for name in positionals:
            options.add_argument(name)
        options.add_argument(
            "--output",
            help="export the whole result as CSV to this folder instead of showing it",
        )
        if dated:
            options.add_argument(
                "--as-of",
                type=date.fromisoformat,
                default=date.today(),
                help="date for ages",
            )
        return options

    command(build, "raw_folder", dated=True).add_argument(
        "--resume",
        action="store_true",
        help="keep the tables that an interrupted run finished from the same files",
    )
    command(load, "raw_folder", dated=True)
    command(purge).add_argument("cutoff", type=date.fromisoformat)
    command(extract, "extract_folder").add_argument(
        "--least-group", type=int, default=MIN_GROUP_SIZE
    )
    command(publish, dated=True)
    command(inbox, "landing_folder")
    command(reflag, "ranges_file")
    command(check)
    command(ledger)
    command(questions, "reports_folder")
    command(analyze, "reports_folder")
    command(report).add_argument(
        "name", choices=REPORTS, metavar="name", help=", ".join(REPORTS)
    )
    command(sql, "query")
    command(script, "script_file", "reports_folder")
    command(tables)
    command(show).add_argument("table", type=Table.parse)
    command(compact).add_argument("table", type=Table.parse)
    command(unused).add_argument("--keep-versions", type=int, default=20)
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command. The exit status is 1 if a load, a rule or a statement failed, or if a purge left files."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("wardhouse").setLevel(logging.INFO)
    try:
        outcome = args.run(Warehouse(create_session(), args.warehouse), args)
    except (FileNotFoundError, MissingTable, UnfinishedBuild, UnreadableFiles) as error:
        log.error("%s", error.args[0])
        return 1
    return 1 if outcome is False else 0
