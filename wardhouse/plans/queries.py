"""Run a job over a folder of bronze tables, with a temporary warehouse, and return its result."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from wardhouse.models import tables as t
from wardhouse.models.catalog import (
    open_bronze,
    materialize_all_layers,
    materialize_models,
)
from wardhouse.models.terms import REPORTING_DATE
from wardhouse.plans import (
    analysis,
    backfill,
    build,
    extract,
    ingest,
    publish,
    retention,
)
from wardhouse.session import session_secret
from wardhouse.sources.exports import export_csv, read_export
from wardhouse.sources.lines import detect_header_drift
from wardhouse.sources.scratch import scratch_folder
from wardhouse.sources.warehouse import Tables, Warehouse


def _all_layers(spark: SparkSession, folder: str) -> Tables:
    """Return the bronze tables, read in place, and the silver and gold tables materialized from them."""
    clinic = open_bronze(spark, folder)
    return {
        **{table: clinic[table] for table in t.SOURCE_COLUMNS},
        **materialize_models(spark, clinic).snapshot(),
    }


def build_and_test_models(spark: SparkSession, folder: str) -> DataFrame:
    """Build and test silver and gold, and return the status of each model and rule."""
    clinic = open_bronze(spark, folder)
    bronze = {table: clinic[table] for table in t.SOURCE_COLUMNS}
    return build.build_models(
        bronze, Warehouse.temporary(spark), REPORTING_DATE
    ).node_summary()


def quarantine_and_publish(spark: SparkSession, folder: str) -> DataFrame:
    """Build the models with invalid rows quarantined, and return their row counts and publication status."""
    publication = publish.quarantine_and_publish(
        open_bronze(spark, folder), Warehouse.temporary(spark), REPORTING_DATE
    )
    return publication.summary()


def table_row_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Materialize silver and gold, and return the row count of every table in all layers."""
    return build.table_row_counts(spark, _all_layers(spark, folder))


def business_questions_run(spark: SparkSession, folder: str) -> DataFrame:
    """Materialize silver and gold, and answer the four standard business questions from them."""
    warehouse = materialize_models(spark, open_bronze(spark, folder))
    return analysis.answer_business_questions(
        warehouse, scratch_folder(spark, "answers")
    )


def analysis_headlines(spark: SparkSession, folder: str) -> DataFrame:
    """Materialize silver and gold, run the standard analysis on them, and return its headline metrics."""
    return analysis.run_analysis(
        spark, _all_layers(spark, folder), scratch_folder(spark, "analysis")
    )


def lab_reflag_backfill(spark: SparkSession, folder: str) -> DataFrame:
    """Materialize lab results with the current ranges, backfill with the revised ranges, and return changed flags."""
    clinic = open_bronze(spark, folder)
    return backfill.reflag_lab_results(
        materialize_models(spark, clinic, [t.STG_LAB_RESULTS]), clinic[t.REVISED_RANGES]
    )


def inbox_load_with_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Load the booking desks' files, quarantine malformed lines, and return the outcome for each line."""
    return ingest.load_inbox(
        open_bronze(spark, folder)[t.INBOX_LINES], Warehouse.temporary(spark)
    )


def inbox_header_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Compare the header of each booking desk file with the expected appointment columns."""
    return detect_header_drift(
        open_bronze(spark, folder)[t.INBOX_LINES], t.SOURCE_COLUMNS[t.APPOINTMENTS]
    )


def write_csv_export(spark: SparkSession, folder: str) -> DataFrame:
    """Export the raw appointments to CSV without lineage columns, and read the export back."""
    export_path = scratch_folder(spark, "export")
    export_csv(
        open_bronze(spark, folder)[t.APPOINTMENTS].select(
            *t.SOURCE_COLUMNS[t.APPOINTMENTS]
        ),
        export_path,
    )
    return read_export(spark, export_path)


def patient_retention_purge(
    spark: SparkSession, folder: str, cutoff: date = date(2024, 7, 1)
) -> DataFrame:
    """Materialize all layers, purge patients last seen before the cutoff, and return a per-table summary."""
    return retention.purge_expired(
        materialize_all_layers(spark, open_bronze(spark, folder)), cutoff
    ).summary


def pseudonymized_extract(spark: SparkSession, folder: str) -> DataFrame:
    """Materialize the models, and export their visits and lab results pseudonymized with the session secret."""
    models = [t.STG_PATIENTS, t.STG_APPOINTMENTS, t.STG_LAB_RESULTS, t.DIM_PATIENTS]
    snapshot = materialize_models(spark, open_bronze(spark, folder), models).snapshot()
    return extract.release_extract(
        snapshot, scratch_folder(spark, "extract"), session_secret(spark)
    )
