"""Nightly load: ingest one delivery of CSV files into an existing warehouse and update all three layers."""

from dataclasses import dataclass
from datetime import UTC, date, datetime

from pyspark.sql import DataFrame

from wardhouse.models import tables as t
from wardhouse.models.catalog import ClinicTables, conform_bronze
from wardhouse.operators.frames import create_local_df
from wardhouse.plans.build import MODELS_BEHIND_BRONZE
from wardhouse.plans.incremental import merge_batch
from wardhouse.plans.ingest import BronzeLoad, find_entities, load_each
from wardhouse.plans.lab_files import append_lab_files
from wardhouse.quality.rules import QualityReport, evaluate_rules
from wardhouse.session import run_for_each, run_concurrently
from wardhouse.sources.csv_files import SOURCE_FILE, read_csv_files
from wardhouse.sources.layouts import file_name, list_files
from wardhouse.sources.scratch import materialize
from wardhouse.sources.warehouse import Draft, Table, Tables, Warehouse


class UnfinishedBuild(RuntimeError):
    """Raised when silver and gold lag behind bronze and cannot safely be updated without a rebuild."""


@dataclass(frozen=True)
class DeliveryReport:
    """The outcome of a delivery: rows added per bronze table, failed entities and post-load data quality results."""

    load: BronzeLoad
    quality: QualityReport

    @property
    def succeeded(self) -> bool:
        """Whether every entity loaded and every rule passed."""
        return not self.load.failed and self.quality.passed


def _find_new_files(draft: Draft, table: Table, path: str) -> list[str]:
    files = list_files(draft.spark, path)
    incoming_df = create_local_df(
        draft.spark, [(file_name(file),) for file in files], f"{SOURCE_FILE} string"
    )
    ingested_df = draft.read_or_empty(table, incoming_df).select(SOURCE_FILE).distinct()
    ingested_names = {
        name for (name,) in incoming_df.join(ingested_df, SOURCE_FILE).collect()
    }
    return [file for file in files if file_name(file) not in ingested_names]


def _merge_delivery(draft: Draft, delivery: Tables, as_of: date) -> None:
    spark = draft.spark
    batch = conform_bronze(spark, delivery)
    existing = conform_bronze(spark, draft)
    merge_tasks = [
        lambda: merge_batch(draft, batch[t.PATIENTS], batch[t.APPOINTMENTS], as_of)
    ]
    if t.LAB_RANGES not in delivery:
        merge_tasks.append(
            lambda: append_lab_files(
                draft, batch[t.LAB_RESULTS], existing[t.LAB_RANGES]
            )
        )
    run_concurrently(spark, *merge_tasks)
    # Merge before appending to bronze: after a full build, the merges treat every bronze row as already applied.
    run_for_each(
        spark, lambda table: draft.append(table, delivery[table], widen=True), delivery
    )
    if t.LAB_RANGES in delivery:
        clinic = ClinicTables(conform_bronze(spark, draft).__getitem__, as_of)
        clinic.write_all(draft, [t.STG_LAB_RESULTS, t.MONTHLY_LAB_RESULTS])


def load_delivery(
    delivery_folder: str, warehouse: Warehouse, as_of: date
) -> DeliveryReport:
    """Atomically append a folder's new files to bronze and merge them into silver and gold, then run quality rules.

    Files are identified by name, and those already in bronze are skipped. A failed delivery is therefore safe to retry,
    but file names must be unique across deliveries. An entity with a malformed file loads no rows.
    New normal ranges also apply to historical results, so they trigger a rebuild of both lab tables.
    """
    spark = warehouse.spark
    draft = warehouse.draft()
    loaded_at = datetime.now(UTC)
    if MODELS_BEHIND_BRONZE in draft.marks:
        raise UnfinishedBuild(
            "the last build did not write every model; build again before loading a delivery"
        )
    entities = find_entities(spark, delivery_folder)

    def read_new_rows(table: Table) -> DataFrame | None:
        df = read_csv_files(
            spark, _find_new_files(draft, table, entities[table]), loaded_at
        )
        return None if df is None else materialize(df)

    load = load_each(spark, entities, read_new_rows)
    if load.loaded:
        _merge_delivery(draft, load.loaded, as_of)
        warehouse.publish(draft)
    quality = evaluate_rules(draft)
    quality.log_verdict()
    return DeliveryReport(load, quality)
